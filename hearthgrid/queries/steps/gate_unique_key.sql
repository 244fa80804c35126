-- uses: complete_persons
WITH variants AS (
  SELECT DISTINCT filename, hhid, code, year, survname, subnatid1, subnatid2, strata, psu, hhsize,
         urban, cooksource, internet, ownhouse, roof, wall, floor, rooms, electricity, imp_wat_rec,
         imp_san_rec, radio, tv, fridge, computer, bcycle, mcycle, car, agriland, area_agriland
  FROM complete_persons
)
SELECT filename, sum(copies)::BIGINT AS n_rows, count(*) AS n_hhids,
       count(*) FILTER (copies > 1) AS n_repeated, max(copies) AS max_copies,
       max(copies) = 1 AS passed
FROM (SELECT filename, hhid, count(*) AS copies FROM variants GROUP BY ALL)
GROUP BY filename
