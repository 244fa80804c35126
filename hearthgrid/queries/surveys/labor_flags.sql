-- uses: unit_outcomes
SELECT filename, hhid, pid,
       COLUMNS('^((un|self)?employed|notinlf|agriculture|industry|services)(_year)?$')
FROM unit_outcomes
WHERE unit = 'ind'
