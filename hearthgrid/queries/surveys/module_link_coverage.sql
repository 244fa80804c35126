-- uses: cell_parents
WITH p AS (SELECT DISTINCT coalesce(code, countrycode) AS code, year, hhid FROM persons),
s AS (SELECT DISTINCT code, year, hhid FROM household_spatial),
l AS (SELECT DISTINCT code, year, loc_id FROM household_spatial),
c AS (SELECT DISTINCT code, year, h3_7 FROM location_cells),
ids (kind, code, year, id) AS (
  SELECT 1, code, year, hhid::VARCHAR FROM p
  UNION ALL SELECT 2, * FROM p ANTI JOIN s USING (code, year, hhid)
  UNION ALL SELECT 3, * FROM s ANTI JOIN p USING (code, year, hhid)
  UNION ALL SELECT 4, * FROM l
  UNION ALL SELECT 5, * FROM l
    ANTI JOIN (FROM location_cells WHERE h3_7 IS NOT NULL) USING (code, year, loc_id)
  UNION ALL SELECT 6, * FROM c
  UNION ALL SELECT 7, * FROM c ANTI JOIN grid_cells USING (h3_7)
  UNION ALL SELECT 8, code, year, h3_7 FROM c JOIN cell_parents USING (h3_7)
    ANTI JOIN weather_monthly USING (h3_5)
)
SELECT code, year, count(id) FILTER (kind = 1) AS households,
       count(id) FILTER (kind = 2) AS households_without_spatial,
       count(id) FILTER (kind = 3) AS spatial_without_persons,
       count(id) FILTER (kind = 4) AS locations,
       count(id) FILTER (kind = 5) AS locations_without_cells,
       count(id) FILTER (kind = 6) AS cells,
       count(id) FILTER (kind = 7) AS cells_without_boundary,
       count(id) FILTER (kind = 8) AS cells_without_weather
FROM ids
WHERE code IS NOT NULL
GROUP BY code, year
