-- uses: build_analysis_dataset, location_panel_ids
SELECT *, lag(year) OVER years AS previous_year,
       poverty_rate - lag(poverty_rate) OVER years AS rate_change,
       t_shock - lag(t_shock) OVER years AS shock_change
FROM (
  SELECT h3_loc_id, year, count(*) AS households,
         sum(weight * poor_300ln) / sum(weight) AS poverty_rate,
         sum(weight * t_shock) / sum(weight) FILTER (t_shock IS NOT NULL) AS t_shock
  FROM build_analysis_dataset JOIN location_panel_ids USING (code, year, loc_id)
  WHERE weight > 0 AND poor_300ln IS NOT NULL
  GROUP BY h3_loc_id, year
)
WINDOW years AS (PARTITION BY h3_loc_id ORDER BY year)
