-- uses: attach_spatial
SELECT code, year, loc_id, urban,
       string_agg(int_date::VARCHAR, ', ' ORDER BY int_date) AS int_dates,
       count(int_date)::INT AS n_dates
FROM (SELECT DISTINCT code, year, loc_id, urban, int_date FROM attach_spatial)
WHERE loc_id IS NOT NULL
GROUP BY code, year, loc_id, urban
