-- uses: mapped_cells, location_interview_dates
-- The size of each location and weather dataset, were its survey or country registered.
SELECT code, year, 'H3' AS kind, count(*) AS n_rows FROM location_cells GROUP BY ALL
UNION ALL
SELECT code, year, 'LOC', count(*)
FROM (SELECT DISTINCT code, year, loc_id FROM mapped_cells WHERE code <> 'FJI')
LEFT JOIN location_interview_dates USING (code, year, loc_id)
GROUP BY ALL
UNION ALL
SELECT code, NULL, 'weather', count(*)
FROM weather_monthly
WHERE code IN (SELECT filename[1:3] FROM file_catalog
               WHERE collection = 'WEATHER' AND ends_with(filename, '.parquet')
                 AND size_bytes < 524288000)
GROUP BY code
