-- uses: mapped_cells
SELECT code, year, loc_id, count(*) AS n_cells, sum(area_km2) AS area_h3_7, sum(pop) AS pop_2020,
       sum(pop) / sum(area_km2) FILTER (pop IS NOT NULL) AS pop_2020_density,
       100 * sum(pop_female) FILTER (pop IS NOT NULL)
         / nullif(sum(pop) FILTER (pop_female IS NOT NULL), 0) AS pop_2020_f,
       100 - pop_2020_f AS pop_2020_m,
       100 * sum(pop_flood) FILTER (pop IS NOT NULL)
         / nullif(sum(pop) FILTER (pop_flood IS NOT NULL), 0) AS flood_pop_pct,
       sum(road_m) / sum(area_km2) FILTER (road_m IS NOT NULL) AS road_density,
       sum(city_minutes * pop) / nullif(sum(pop) FILTER (city_minutes IS NOT NULL), 0) AS ttime_city
FROM mapped_cells
GROUP BY code, year, loc_id
