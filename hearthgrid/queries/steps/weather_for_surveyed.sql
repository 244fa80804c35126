SELECT code, * EXCLUDE (code) FROM weather_monthly WHERE code IN (SELECT code FROM survey_registry)
