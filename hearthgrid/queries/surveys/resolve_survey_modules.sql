-- uses: survey_work_list
WITH person_files AS (SELECT filename, count(*) AS n FROM persons GROUP BY ALL),
spatial_files AS (SELECT filename, count(*) AS n FROM household_spatial GROUP BY ALL),
cell_files AS (SELECT filename, count(*) AS n FROM location_cells GROUP BY ALL)
SELECT code, year, s.filename AS spatial_file, coalesce(a.filename, g.filename) AS person_file,
       c.filename AS cell_file, coalesce(s.n, 0) AS spatial_rows,
       coalesce(a.n, g.n, 0) AS person_rows, coalesce(c.n, 0) AS cell_rows
FROM survey_work_list
LEFT JOIN spatial_files s ON s.filename = stem || 'SPAT.dta'
LEFT JOIN person_files a ON a.filename = stem || 'ALL.dta'
LEFT JOIN person_files g ON g.filename = stem || 'GPWG.dta'
LEFT JOIN cell_files c ON c.filename = stem || 'H3.dta'
