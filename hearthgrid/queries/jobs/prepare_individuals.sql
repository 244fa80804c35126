-- uses: accepted_units
SELECT * EXCLUDE (depend) FROM accepted_units WHERE ends_with(dataset, '_ind')
