SELECT l.*, g.* EXCLUDE (h3_7, code)
FROM (SELECT DISTINCT code, year, loc_id, h3_7 FROM location_cells) l
JOIN grid_cells g ON l.h3_7 = g.h3_7
