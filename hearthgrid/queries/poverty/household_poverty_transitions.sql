-- uses: household_outcomes
WITH visits AS (
  SELECT code, year, hhid, weight, poor_300ln AS poor,
         dense_rank() OVER (PARTITION BY code ORDER BY year) AS wave
  FROM household_outcomes
  WHERE hhid IS NOT NULL AND poor_300ln IS NOT NULL AND weight > 0
  QUALIFY filename = max(filename) OVER (PARTITION BY code, year, hhid)
)
SELECT a.code, a.year AS year_before, b.year AS year_after, a.poor AS poor_before,
       b.poor AS poor_after, count(*) AS households, sum(b.weight) AS population,
       sum(b.weight) / sum(sum(b.weight)) OVER (PARTITION BY a.code, a.year, a.poor) AS share
FROM visits a JOIN visits b ON a.code = b.code AND a.hhid = b.hhid AND b.wave = a.wave + 1
GROUP BY a.code, a.year, b.year, a.poor, b.poor
