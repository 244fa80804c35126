-- uses: latest_version
SELECT *, row_number() OVER (ORDER BY code, year)::INT AS work_order
FROM (FROM latest_version QUALIFY row_number() OVER (PARTITION BY code, year ORDER BY filename) = 1)
