-- uses: cell_parents
WITH RECURSIVE corners AS (SELECT h3_7, unnest(boundary) AS corner FROM grid_cells),
neighbours AS (
  SELECT a.h3_7, b.h3_7 AS other
  FROM corners a JOIN corners b USING (corner)
  WHERE a.h3_7 <> b.h3_7
  GROUP BY ALL
  HAVING count(*) >= 2
), reached (h3_7, h3_5, n_steps) USING KEY (h3_7) AS (
  SELECT h3_7, h3_5, 0
  FROM grid_cells JOIN cell_parents USING (h3_7) SEMI JOIN weather_monthly USING (h3_5)
  UNION ALL
  SELECT other, min(h3_5), min(n_steps) + 1
  FROM reached JOIN neighbours USING (h3_7)
  WHERE other NOT IN (SELECT h3_7 FROM recurring.reached)
  GROUP BY other
)
SELECT h3_7, h3_5, n_steps FROM grid_cells LEFT JOIN reached USING (h3_7)
