-- uses: rolled_up_households
SELECT filename, hhid, code, year, survname, urban, hhsize, members, welfare, weight, t_wage_total,
       laborincome, cellphone, literacy, educat7, educat5, educat4, educy, depend, male, njobs,
       lstatus, empstat, ocusec, industrycat10, industrycat4, occup, lstatus_year, empstat_year,
       ocusec_year, industrycat10_year, industrycat4_year, occup_year
FROM rolled_up_households
