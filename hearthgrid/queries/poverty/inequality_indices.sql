-- uses: weighted_welfare
-- The pairs that lie on opposite sides of the step between two values each span that step.
WITH steps AS (
  SELECT code, year, y, count(*) AS n, sum(weight) AS w, sum(w) OVER survey AS total,
         sum(w * y) OVER survey / total AS m, sum(w) OVER ascending / total AS below,
         coalesce(lead(y) OVER ascending - y, 0) AS step
  FROM weighted_welfare
  WHERE y > 0
  GROUP BY code, year, y
  WINDOW survey AS (PARTITION BY code, year), ascending AS (PARTITION BY code, year ORDER BY y)
)
SELECT code, year, sum(n)::BIGINT AS n_persons, max(m) AS mean_welfare,
       sum(below * (1 - below) * step / m) AS gini, sum(w / total * y / m * ln(y / m)) AS theil,
       sum(w / total * ln(m / y)) AS mean_log_deviation
FROM steps
GROUP BY code, year
