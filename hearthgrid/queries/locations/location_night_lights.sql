-- uses: mapped_cells
SELECT code, year, loc_id,
       sum(area_km2 * recent) / sum(area_km2) FILTER (recent IS NOT NULL) AS viirs_ntl,
       100 * sum(area_km2 * (recent - earlier))
         / nullif(sum(area_km2 * earlier) FILTER (recent IS NOT NULL), 0) AS viirs_ntl_5y
FROM (SELECT *, if(year >= 2012, lights[year - 2011], NULL) AS recent,
             if(year >= 2017, lights[year - 2016], NULL) AS earlier
      FROM mapped_cells)
GROUP BY code, year, loc_id
