-- uses: household_interviews, cell_parents, current_daily_weather
WITH main_cells AS (
  SELECT code, year, loc_id, h3_5
  FROM location_cells JOIN cell_parents USING (h3_7)
  GROUP BY code, year, loc_id, h3_5
  QUALIFY row_number() OVER (
    PARTITION BY code, year, loc_id ORDER BY count(DISTINCT h3_7) DESC, h3_5) = 1
), earlier AS (
  SELECT i.code, year, hhid, int_date, m.h3_5, int_date - obs_date AS back, r, tx
  FROM household_interviews i
  JOIN main_cells m USING (code, year, loc_id)
  LEFT JOIN current_daily_weather d ON d.h3_5 = m.h3_5 AND obs_date < int_date
  WHERE int_date IS NOT NULL
)
SELECT code, year, hhid, int_date, h3_5, count(*) FILTER (back <= 30)::INT AS n_days,
       sum(r) FILTER (back <= 30) AS rain_total, max(tx) FILTER (back <= 30) AS max_tx,
       sum((tx > 35)::INT) FILTER (back <= 30)::INT AS hot_days,
       min(back) FILTER (r >= 1)::INT AS days_since_rain
FROM earlier
GROUP BY ALL
