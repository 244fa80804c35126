WITH expected AS (
  SELECT h3_5, unnest(generate_series(
           min(min(timestamp)) OVER (), max(max(timestamp)) OVER (), INTERVAL 1 MONTH))::DATE
           AS timestamp
  FROM weather_monthly
  GROUP BY h3_5
), missing AS (
  SELECT *, year(timestamp) * 12 + month(timestamp)
              - row_number() OVER (PARTITION BY h3_5 ORDER BY timestamp) AS run
  FROM expected
  ANTI JOIN (FROM weather_monthly WHERE haz_t + haz_r IS NOT NULL) USING (h3_5, timestamp)
)
SELECT h3_5, min(timestamp) AS first_month, max(timestamp) AS last_month, count(*)::INT AS n_months
FROM missing
GROUP BY h3_5, run
