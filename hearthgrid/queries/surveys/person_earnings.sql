-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^(wages|laborincome)_') FROM unit_outcomes WHERE unit = 'ind'
