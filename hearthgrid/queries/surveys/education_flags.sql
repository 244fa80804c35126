-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^educ_com') FROM unit_outcomes WHERE unit = 'ind'
