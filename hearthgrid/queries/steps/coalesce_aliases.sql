SELECT filename, hhid, pid, coalesce(code, countrycode) AS code, coalesce(hhsize, hsize) AS hhsize,
       coalesce(weight, weight_p) AS weight, coalesce(subnatid1, subnatid) AS subnatid1
FROM persons
