-- uses: complete_persons
SELECT filename, sum(copies)::BIGINT AS n_rows, count(*) AS n_pids,
       count(*) FILTER (copies > 1) AS n_repeated, max(copies) AS max_copies,
       max(copies) = 1 AS passed
FROM (SELECT filename, pid, count(*) AS copies FROM complete_persons GROUP BY ALL)
GROUP BY filename
