-- uses: current_daily_weather
SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, count(tx)::INT AS n_days,
       sum((tx > 35)::DOUBLE) AS haz_tx35, sum((tx > 40)::DOUBLE) AS haz_tx40,
       sum((tn > 20)::DOUBLE) AS haz_tr
FROM current_daily_weather
GROUP BY ALL
