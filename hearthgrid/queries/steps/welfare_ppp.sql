-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^welf_ppp_')
FROM unit_outcomes
WHERE unit = 'ind'
