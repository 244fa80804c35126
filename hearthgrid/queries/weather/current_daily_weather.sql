SELECT h3_5, obs_date, code, received_at,
       if(isnan(COLUMNS('^(t|tn|tx|r|mrsos|pet)$')), NULL, COLUMNS('^(t|tn|tx|r|mrsos|pet)$')),
       count(DISTINCT received_at) OVER (PARTITION BY h3_5, obs_date)::INT AS n_reports
FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY h3_5, obs_date ORDER BY received_at DESC) = 1
