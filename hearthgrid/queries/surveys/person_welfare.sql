-- uses: unit_outcomes
SELECT filename, code, year, hhid, pid, weight, datalevel, countryname,
       COLUMNS('^(cpi|icp|welf_|poor_)')
FROM unit_outcomes
WHERE unit = 'ind'
