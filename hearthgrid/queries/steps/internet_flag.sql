-- uses: unit_outcomes
SELECT filename, hhid, pid, internet_access
FROM unit_outcomes
WHERE unit = 'ind'
