-- uses: cell_parents
WITH years AS (
  SELECT h3_5, year(timestamp)::INT AS year, sum(haz_tx35) AS hot_days
  FROM (SELECT DISTINCT * FROM weather_monthly)
  GROUP BY ALL
  HAVING count(haz_tx35) = 12
)
SELECT code, year, sum(pop) AS covered_pop, sum(if(hot_days >= 30, pop, 0)) AS exposed_pop,
       sum(pop * hot_days) AS person_days, person_days / covered_pop AS mean_hot_days
FROM grid_cells JOIN cell_parents USING (h3_7) JOIN years USING (h3_5)
WHERE pop > 0
GROUP BY code, year
