-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^(employed|unemployed|notinlf)')
FROM unit_outcomes
WHERE unit = 'ind'
