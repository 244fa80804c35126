-- uses: unit_outcomes
SELECT filename, hhid, pid, selfemployed, selfemployed_year
FROM unit_outcomes
WHERE unit = 'ind'
