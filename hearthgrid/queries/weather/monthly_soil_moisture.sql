-- uses: current_daily_weather
SELECT h3_5, date_trunc('month', obs_date)::DATE AS timestamp, count(mrsos)::INT AS n_days,
       avg(mrsos) AS haz_mrsos, sum(pet) AS pet
FROM current_daily_weather
GROUP BY ALL
