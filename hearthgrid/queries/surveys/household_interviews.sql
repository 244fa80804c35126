-- uses: dated_spatial
SELECT code, year, hhid, loc_id, adm2cd_c, int_date, timestamp,
       count(*) OVER (PARTITION BY code, year, hhid) AS n_rows
FROM dated_spatial
WHERE hhid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, year, hhid ORDER BY int_date, loc_id, adm2cd_c) = 1
