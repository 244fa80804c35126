-- uses: unit_outcomes
SELECT filename, hhid, pid, COLUMNS('^(agriculture|industry|services)(_year)?$')
FROM unit_outcomes
WHERE unit = 'ind'
