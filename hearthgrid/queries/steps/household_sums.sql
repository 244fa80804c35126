-- uses: rolled_up_households
SELECT filename, hhid, weight, t_wage_total, laborincome
FROM rolled_up_households
