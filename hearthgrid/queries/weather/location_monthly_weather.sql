-- uses: mapped_cells, cell_parents
SELECT code, year, loc_id, timestamp, sum(pop) AS covered_pop,
       sum(COLUMNS('^haz_') * pop) / sum(if(COLUMNS('^haz_') IS NULL, NULL, pop))
FROM mapped_cells
JOIN cell_parents USING (h3_7)
JOIN (SELECT DISTINCT * EXCLUDE (code) FROM weather_monthly) USING (h3_5)
WHERE pop > 0
GROUP BY code, year, loc_id, timestamp
