SELECT code || '_weather' AS dataset, *
FROM weather_monthly
WHERE code IN (SELECT code FROM survey_registry)
  AND code IN (SELECT filename[1:3] FROM file_catalog
               WHERE collection = 'WEATHER' AND ends_with(filename, '.parquet')
                 AND size_bytes < 524288000)
