-- uses: monthly_temperature, monthly_heat_days, monthly_precipitation
-- uses: monthly_max_5day_rain, monthly_soil_moisture
WITH finished AS (
  SELECT h3_5, code, timestamp, COLUMNS('^haz_'), pet
  FROM (SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, min(code) AS code
        FROM current_daily_weather
        GROUP BY ALL
        HAVING count(*) = day(last_day(min(obs_date))))
  JOIN monthly_temperature USING (h3_5, timestamp)
  JOIN monthly_heat_days USING (h3_5, timestamp)
  JOIN monthly_precipitation USING (h3_5, timestamp)
  JOIN monthly_max_5day_rain USING (h3_5, timestamp)
  JOIN monthly_soil_moisture USING (h3_5, timestamp)
)
SELECT DISTINCT *, 'kept' AS origin FROM weather_monthly ANTI JOIN finished USING (h3_5, timestamp)
UNION ALL BY NAME
SELECT *, 'replaced' AS origin FROM finished SEMI JOIN weather_monthly USING (h3_5, timestamp)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM finished ANTI JOIN weather_monthly USING (h3_5, timestamp)
