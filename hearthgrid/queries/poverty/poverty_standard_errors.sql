-- uses: weighted_welfare
WITH surveys AS (
  SELECT *, sum(weight) OVER survey AS total, sum(weight * poor) OVER survey / total AS rate
  FROM weighted_welfare
  WINDOW survey AS (PARTITION BY code, year)
), clusters AS (
  SELECT code, year, strata, max(rate) AS rate, sum(weight * (poor - rate) / total) AS score
  FROM surveys
  GROUP BY code, year, strata, psu
), layers AS (
  SELECT code, year, max(rate) AS rate, count(*) AS n,
         if(n > 1, n / (n - 1) * n * var_pop(score), NULL) AS contribution
  FROM clusters
  GROUP BY code, year, strata
)
SELECT code, year, count(*) AS n_strata, sum(n)::BIGINT AS n_clusters, max(rate) AS poverty_rate,
       sqrt(sum(contribution)) AS std_error
FROM layers
GROUP BY code, year
