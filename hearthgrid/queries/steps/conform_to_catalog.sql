SELECT code, year, survname, hhid::VARCHAR AS hhid, int_year, int_month, int_day, urban, loc_id,
       loc_type, ttime_health, pop_road_2km, nam_1, adm1cd_c, adm2cd_c
FROM household_spatial
