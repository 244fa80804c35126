SELECT filename, count(*) AS n_rows, count(*) - count(welfare) AS n_missing,
       n_missing / n_rows AS missing_share, 2 * n_missing <= n_rows AS passed
FROM persons
GROUP BY filename
