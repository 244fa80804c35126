-- uses: unit_outcomes
SELECT filename, hhid, pid, solidcookfuel
FROM unit_outcomes
WHERE unit = 'ind'
