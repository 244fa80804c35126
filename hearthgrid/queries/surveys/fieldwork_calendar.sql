-- uses: household_interviews
WITH months AS (
  SELECT code, year,
         unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 MONTH))::DATE
           AS timestamp
  FROM household_interviews
  GROUP BY code, year
)
SELECT code, year, timestamp, count(hhid) AS households, count(DISTINCT loc_id) AS locations,
       sum(count(hhid)) OVER (PARTITION BY code, year ORDER BY timestamp)
         / sum(count(hhid)) OVER (PARTITION BY code, year) AS cumulative_share
FROM months LEFT JOIN household_interviews USING (code, year, timestamp)
GROUP BY code, year, timestamp
