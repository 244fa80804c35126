-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^poor_')
FROM unit_outcomes
WHERE unit = 'ind'
