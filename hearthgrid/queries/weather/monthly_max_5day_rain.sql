-- uses: current_daily_weather
SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, count(total)::INT AS n_spans,
       max(total) AS haz_rx5day
FROM (
  SELECT h3_5, obs_date, if(count(r) OVER span = 5, sum(r) OVER span, NULL) AS total
  FROM current_daily_weather
  WINDOW span AS (PARTITION BY h3_5 ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
)
GROUP BY ALL
