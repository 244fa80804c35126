SELECT filename, variable, count(*) AS n_rows, count(nullif(value, '')) AS n_filled,
       n_filled = 0 AS is_empty
FROM (
  UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM persons)
  ON COLUMNS(* EXCLUDE (filename)) INTO NAME variable VALUE value
)
GROUP BY filename, variable
