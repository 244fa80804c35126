-- uses: unit_outcomes
SELECT filename, hhid, pid, countryname, COLUMNS('^(cpi|icp)')
FROM unit_outcomes
WHERE unit = 'ind'
