-- uses: unit_outcomes
SELECT filename, hhid, code, year, countryname, weight,
       COLUMNS('^(welf|poor|wages|laborincome)_'), educ_com1, educ_com2, educ_com3,
       COLUMNS('^((un|self)?employed|notinlf|agriculture|industry|services)(_year)?$'),
       solidcookfuel, internet_access, ownhouse_secure, renthouse
FROM unit_outcomes
WHERE unit = 'hh'
