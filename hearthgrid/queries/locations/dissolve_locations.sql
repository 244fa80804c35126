-- uses: mapped_cells
WITH edges AS (
  SELECT code, year, loc_id, h3_7, boundary[i] AS tail, boundary[i % len(boundary) + 1] AS head
  FROM (SELECT *, generate_subscripts(boundary, 1) AS i FROM mapped_cells)
)
SELECT code, year, loc_id, tail.lng AS from_lng, tail.lat AS from_lat, head.lng AS to_lng,
       head.lat AS to_lat, h3_7
FROM edges
ANTI JOIN (SELECT code, year, loc_id, e.head AS tail, e.tail AS head FROM edges e)
  USING (code, year, loc_id, tail, head)
