-- uses: cell_parents
SELECT l.code, year, loc_id, h3_7, h3_6, h3_5,
       'POLYGON ((' || array_to_string(corners, ', ') || ', ' || corners[1] || '))' AS geom,
       list_max(longitudes) - list_min(longitudes) > 180 AS crosses_antimeridian
FROM (SELECT DISTINCT code, year, loc_id, h3_7 FROM location_cells) l
JOIN cell_parents USING (h3_7)
LEFT JOIN (
  SELECT h3_7, [printf('%.6f %.6f', c.lng + 0, c.lat + 0) FOR c IN boundary] AS corners,
         [c.lng FOR c IN boundary] AS longitudes
  FROM grid_cells
) USING (h3_7)
