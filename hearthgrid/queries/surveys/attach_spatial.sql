-- uses: complete_persons, dated_spatial
SELECT p.filename, code, year, p.survname, hhid, pid, p.urban, loc_id, loc_type, s.int_year,
       s.int_month, int_day, int_date, timestamp, ttime_health, pop_road_2km, nam_1, adm1cd_c,
       adm2cd_c
FROM complete_persons p LEFT JOIN dated_spatial s USING (code, year, hhid)
