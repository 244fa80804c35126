-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^welf_lcu_')
FROM unit_outcomes
WHERE unit = 'ind'
