-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^wages_')
FROM unit_outcomes
WHERE unit = 'ind'
