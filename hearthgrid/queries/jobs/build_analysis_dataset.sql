-- uses: unit_outcomes, household_interviews, household_weather_exposure, location_area_measures
SELECT filename, hhid, code, year, weight, urban, members, depend, educy, welf_ppp_2021, poor_300ln,
       loc_id, adm2cd_c, timestamp, t_12m, r_12m, hot_days_12m, t_shock, r_shock, pop_2020_density,
       ttime_city
FROM unit_outcomes
LEFT JOIN household_interviews USING (code, year, hhid)
LEFT JOIN household_weather_exposure USING (code, year, hhid, loc_id)
LEFT JOIN location_area_measures USING (code, year, loc_id)
WHERE unit = 'hh' AND hhid IS NOT NULL
