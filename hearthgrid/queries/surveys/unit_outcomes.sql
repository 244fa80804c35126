-- uses: complete_persons, rolled_up_households
-- Persons (unit 'ind') and households (unit 'hh') with every derived variable.
WITH units AS (
  SELECT *, if(code IN ('CHN', 'IND'), urban, 2) AS datalevel,
         if(coalesce(educat7, educat5, educat4) IS NOT NULL, 0, NULL) AS not_completed
  FROM (SELECT 'ind' AS unit, * FROM complete_persons
        UNION ALL BY NAME SELECT 'hh' AS unit, * FROM rolled_up_households)
), divisors AS (
  SELECT *, nullif(cpi2011, 0) AS c11, nullif(cpi2017, 0) AS c17, nullif(cpi2021, 0) AS c21,
         nullif(icp2011, 0) AS i11, nullif(icp2017, 0) AS i17, nullif(icp2021, 0) AS i21,
         t_wage_total / nullif(hhsize, 0) AS wage_each, laborincome / nullif(hhsize, 0) AS pay_each
  FROM units LEFT JOIN price_factors USING (code, year, survname, datalevel)
)
SELECT *,
       welfare / c11 / i11 / 365 AS welf_ppp_2011, welfare / c17 / i17 / 365 AS welf_ppp_2017,
       welfare / c21 / i21 / 365 AS welf_ppp_2021, welfare / c11 / 365 AS welf_lcu_2011,
       welfare / c17 / 365 AS welf_lcu_2017, welfare / c21 / 365 AS welf_lcu_2021,
       (welf_ppp_2011 < 1.9)::INT AS poor_190ln, (welf_ppp_2011 < 3.2)::INT AS poor_320ln,
       (welf_ppp_2011 < 5.5)::INT AS poor_550ln, (welf_ppp_2017 < 2.15)::INT AS poor_215ln,
       (welf_ppp_2017 < 3.65)::INT AS poor_365ln, (welf_ppp_2017 < 6.85)::INT AS poor_685ln,
       (welf_ppp_2021 < 3)::INT AS poor_300ln, (welf_ppp_2021 < 4.2)::INT AS poor_420ln,
       (welf_ppp_2021 < 8.3)::INT AS poor_830ln,
       wage_each / c11 / i11 / 365 AS wages_ppp_2011, wage_each / c17 / i17 / 365 AS wages_ppp_2017,
       wage_each / c21 / i21 / 365 AS wages_ppp_2021, wage_each / c11 / 365 AS wages_lcu_2011,
       wage_each / c17 / 365 AS wages_lcu_2017, wage_each / c21 / 365 AS wages_lcu_2021,
       pay_each / c11 / i11 / 365 AS laborincome_ppp_2011,
       pay_each / c17 / i17 / 365 AS laborincome_ppp_2017,
       pay_each / c21 / i21 / 365 AS laborincome_ppp_2021,
       pay_each / c11 / 365 AS laborincome_lcu_2011, pay_each / c17 / 365 AS laborincome_lcu_2017,
       pay_each / c21 / 365 AS laborincome_lcu_2021,
       if(educat7 >= 3 OR educat5 >= 3 OR educat4 >= 2, 1, not_completed) AS educ_com1,
       if(educat7 >= 3 OR educat5 >= 4 OR educat4 >= 5, 1, not_completed) AS educ_com2,
       if(educat7 >= 4 OR educat5 >= 5 OR educat4 >= 6, 1, not_completed) AS educ_com3,
       if(educat7 >= 5 OR educat5 >= 4 OR educat4 >= 3, 1, not_completed) AS educ_com2_corrected,
       if(educat7 >= 6 OR educat5 >= 5 OR educat4 >= 4, 1, not_completed) AS educ_com3_corrected,
       (lstatus = 1)::INT AS employed, (lstatus = 2)::INT AS unemployed,
       (lstatus = 3)::INT AS notinlf, (empstat = 4)::INT AS selfemployed,
       (industrycat4 = 1)::INT AS agriculture, (industrycat4 = 2)::INT AS industry,
       (industrycat4 = 3)::INT AS services,
       (lstatus_year = 1)::INT AS employed_year, (lstatus_year = 2)::INT AS unemployed_year,
       (lstatus_year = 3)::INT AS notinlf_year, (empstat_year = 4)::INT AS selfemployed_year,
       (industrycat4_year = 1)::INT AS agriculture_year,
       (industrycat4_year = 2)::INT AS industry_year, (industrycat4_year = 3)::INT AS services_year,
       (cooksource IN (1, 3))::INT AS solidcookfuel,
       if(internet <= 4, internet <= 3, NULL)::INT AS internet_access,
       (ownhouse = 1)::INT AS ownhouse_secure, (ownhouse = 2)::INT AS renthouse,
       (roof BETWEEN 31 AND 39)::INT AS roof_finished,
       (wall BETWEEN 31 AND 39)::INT AS wall_finished,
       (floor BETWEEN 31 AND 39)::INT AS floor_finished
FROM divisors
