SELECT * REPLACE (
         coalesce(code, countrycode) AS code, coalesce(hhsize, hsize) AS hhsize,
         coalesce(weight, weight_p) AS weight, coalesce(subnatid1, subnatid) AS subnatid1,
         hhid::VARCHAR AS hhid),
       NULL::VARCHAR AS subnatid3, NULL::INT AS piped
FROM persons
WHERE welfare IS NOT NULL AND coalesce(weight, weight_p) IS NOT NULL AND urban IS NOT NULL
