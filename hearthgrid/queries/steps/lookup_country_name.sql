SELECT code, year, hhid,
       (SELECT min(countryname) FROM price_factors p WHERE p.code = s.code) AS countryname
FROM household_spatial s
