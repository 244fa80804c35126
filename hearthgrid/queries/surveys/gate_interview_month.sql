SELECT filename, count(*) AS n_rows, count(*) - count(int_month) AS n_missing,
       n_missing / n_rows AS missing_share, 2 * n_missing <= n_rows AS passed
FROM household_spatial
GROUP BY filename
