SELECT code, year, survname, vermast, veralt, filename,
       left(filename, greatest(length(filename) - 8, 0)) AS stem,
       (SELECT min(countryname) FROM price_factors p WHERE p.code = latest.code) AS countryname,
       EXISTS (FROM survey_registry r
               WHERE r.code = latest.code AND r.year = latest.year AND source = 'GMD')
         AS registered,
       row_number() OVER (ORDER BY code, year)::INT AS work_order
FROM (
  FROM file_catalog
  WHERE collection = 'GMD' AND module = 'SPAT' AND code IS NOT NULL AND year IS NOT NULL
    AND vermast IS NOT NULL AND veralt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY code, year ORDER BY upper(vermast) DESC, upper(veralt) DESC, filename) = 1
) latest
