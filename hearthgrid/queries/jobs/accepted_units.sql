-- uses: prepare_surveys, resolve_survey_modules, unit_outcomes, dated_spatial
-- The persons and households of the accepted surveys, with the catalog's variables in its order.
SELECT concat_ws('_', m.code, m.year, unit) AS dataset, u.code, countryname, u.year, u.survname,
       u.hhid, pid, s.int_year, s.int_month, int_day, int_date, timestamp, subnatid1, subnatid2,
       subnatid3, strata, psu, weight, welfare, COLUMNS('^(cpi|icp|welf_|poor_)'), t_wage_total,
       COLUMNS('^wages_'), COLUMNS('^laborincome'), u.urban, male, hhsize, njobs, rooms, depend,
       educy, area_agriland, educat7, educat5, educat4, literacy, educ_com1, educ_com2, educ_com3,
       COLUMNS('^(lstatus|empstat|ocusec|industrycat|occup)'),
       COLUMNS('^((un|self)?employed|notinlf|agriculture|industry|services)(_year)?$'),
       cooksource, internet, ownhouse, roof, wall, floor, solidcookfuel, internet_access,
       ownhouse_secure, renthouse, cellphone, piped, agriland, electricity, imp_wat_rec,
       imp_san_rec, radio, tv, fridge, computer, bcycle, mcycle, car, loc_id, loc_type,
       ttime_health, pop_road_2km, nam_1, adm1cd_c, adm2cd_c
FROM (FROM resolve_survey_modules JOIN prepare_surveys USING (code, year)) m
JOIN unit_outcomes u ON u.filename = person_file
LEFT JOIN dated_spatial s
  ON s.filename = spatial_file AND s.code = u.code AND s.year = u.year AND s.hhid = u.hhid
WHERE status = 'accepted'
