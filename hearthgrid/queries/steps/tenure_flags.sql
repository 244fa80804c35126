-- uses: unit_outcomes
SELECT filename, hhid, pid, ownhouse_secure, renthouse
FROM unit_outcomes
WHERE unit = 'ind'
