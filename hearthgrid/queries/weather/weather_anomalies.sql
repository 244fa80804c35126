SELECT h3_5, timestamp, avg(haz_t) OVER season AS t_normal, haz_t - t_normal AS t_anomaly,
       if(count(DISTINCT haz_t) OVER season > 1, t_anomaly / stddev_samp(haz_t) OVER season, NULL)
         AS t_z,
       avg(haz_r) OVER season AS r_normal, 100 * haz_r / nullif(r_normal, 0) AS r_percent
FROM (SELECT DISTINCT * FROM weather_monthly)
WINDOW season AS (PARTITION BY h3_5, month(timestamp))
