WITH RECURSIVE members AS (
  SELECT {code: code, year: year, loc_id: loc_id} AS place, code, h3_7,
         count(*) OVER (PARTITION BY code, year, loc_id) AS size
  FROM (SELECT DISTINCT code, year, loc_id, h3_7 FROM location_cells WHERE h3_7 IS NOT NULL)
), links AS (
  SELECT a.place, b.place AS other
  FROM members a JOIN members b USING (code, h3_7)
  WHERE a.place.year <> b.place.year
  GROUP BY a.place, b.place, a.size, b.size
  HAVING 2 * count(*) >= a.size + b.size - count(*)
), reached (origin, place) AS (
  SELECT place, place FROM members
  UNION SELECT origin, other FROM reached JOIN links USING (place)
)
SELECT origin.code AS code, origin.year AS year, origin.loc_id AS loc_id,
       concat_ws('_', earliest.code, earliest.year, earliest.loc_id) AS h3_loc_id,
       panel_locations, panel_years
FROM (SELECT origin, min(place) AS earliest, count(*) AS panel_locations,
             count(DISTINCT place.year)::INT AS panel_years
      FROM reached GROUP BY origin)
