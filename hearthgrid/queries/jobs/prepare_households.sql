-- uses: accepted_units
SELECT * EXCLUDE (pid) FROM accepted_units WHERE ends_with(dataset, '_hh')
