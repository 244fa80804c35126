-- uses: unit_outcomes
SELECT filename, hhid, pid, datalevel
FROM unit_outcomes
WHERE unit = 'ind'
