-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^laborincome_')
FROM unit_outcomes
WHERE unit = 'ind'
