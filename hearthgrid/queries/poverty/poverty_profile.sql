-- uses: weighted_welfare
SELECT code, year, grain, if(grain LIKE 'region%', subnatid1, NULL) AS subnatid1,
       if(grain LIKE '%area', urban, NULL) AS urban, count(*) AS n_persons,
       sum(weight) AS population, sum(weight * poor) / sum(weight) AS poverty_rate,
       sum(weight * poor * (3 - y) / 3) / sum(weight) AS poverty_gap,
       sum(weight * poor * ((3 - y) / 3) ^ 2) / sum(weight) AS poverty_severity
FROM (SELECT *, unnest(['survey', 'region', 'area', 'region_area']) AS grain FROM weighted_welfare)
GROUP BY 1, 2, 3, 4, 5
