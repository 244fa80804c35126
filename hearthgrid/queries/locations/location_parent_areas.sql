-- uses: cell_parents
SELECT l.code, year, loc_id, count(DISTINCT h3_6) AS n_parents, count(h3_7) AS n_cells,
       sum(area_km2) AS area_h3_6, sum(built_km2) AS built_area
FROM (SELECT DISTINCT code, year, loc_id, h3_6 FROM location_cells JOIN cell_parents USING (h3_7)) l
LEFT JOIN (FROM grid_cells JOIN cell_parents USING (h3_7)) USING (h3_6)
GROUP BY l.code, year, loc_id
