-- uses: current_daily_weather
SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, count(r)::INT AS n_days,
       sum(r) AS haz_r, sum((r >= 1)::DOUBLE) AS haz_r01, sum((r >= 10)::DOUBLE) AS haz_r10,
       sum((r >= 20)::DOUBLE) AS haz_r20, avg(r) FILTER (r >= 1) AS haz_sdii, max(r) AS haz_rx1day
FROM current_daily_weather
GROUP BY ALL
