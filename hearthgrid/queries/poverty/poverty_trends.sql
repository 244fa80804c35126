-- uses: weighted_welfare
WITH surveys AS (
  SELECT code, year, sum(weight * y) / sum(weight) AS mean_welfare,
         sum(weight * poor) / sum(weight) AS poverty_rate
  FROM weighted_welfare
  GROUP BY code, year
), steps AS (
  SELECT *, lag(year) OVER years AS previous_year, lag(mean_welfare) OVER years AS previous_mean,
         lag(poverty_rate) OVER years AS previous_rate
  FROM surveys
  WINDOW years AS (PARTITION BY code ORDER BY year)
), effects AS (
  SELECT *, (SELECT sum(if(y * (mean_welfare / previous_mean) < 3, weight, 0)) / sum(weight)
             FROM weighted_welfare w
             WHERE w.code = steps.code AND w.year = previous_year
               AND mean_welfare > 0 AND previous_mean > 0) - previous_rate AS growth_effect
  FROM steps
)
SELECT code, year, mean_welfare, poverty_rate, previous_year,
       poverty_rate - previous_rate AS rate_change, growth_effect,
       rate_change - growth_effect AS distribution_effect
FROM effects
