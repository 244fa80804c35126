-- uses: rolled_up_households
SELECT filename, hhid, male, njobs, COLUMNS('^(lstatus|empstat|ocusec|industrycat|occup)')
FROM rolled_up_households
