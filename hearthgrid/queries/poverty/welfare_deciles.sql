-- uses: weighted_welfare
WITH lined_up AS (
  SELECT code, year, y, sum(weight) AS w, sum(w) OVER (PARTITION BY code, year ORDER BY y) AS reach,
         sum(w) OVER survey AS total, sum(w * y) OVER survey AS amount
  FROM weighted_welfare
  GROUP BY code, year, y
  WINDOW survey AS (PARTITION BY code, year)
), parts AS (
  SELECT *, greatest(
           least(reach, total * decile / 10) - greatest(reach - w, total * (decile - 1) / 10), 0)
           AS part
  FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM lined_up)
)
SELECT code, year, decile, min(y) FILTER (reach / total >= decile / 10 - 1e-13) AS upper_bound,
       sum(part * y) / sum(part) AS mean_welfare,
       sum(part * y) / nullif(max(amount), 0) AS welfare_share
FROM parts
GROUP BY code, year, decile
