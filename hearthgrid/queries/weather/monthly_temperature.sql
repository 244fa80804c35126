-- uses: current_daily_weather
SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, count(*)::INT AS n_days,
       avg(t) AS haz_t, avg(tn) AS haz_tn, avg(tx) AS haz_tx, avg(tx - tn) AS haz_dtr,
       min(tn) AS haz_tnn, max(tx) AS haz_txx
FROM current_daily_weather
GROUP BY ALL
