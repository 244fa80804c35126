-- uses: complete_persons
WITH texts AS (
  SELECT filename, hhid, coalesce('=' || COLUMNS([
    'code', 'year', 'survname', 'subnatid1', 'subnatid2', 'strata', 'psu', 'hhsize', 'urban',
    'cooksource', 'internet', 'ownhouse', 'roof', 'wall', 'floor', 'rooms', 'electricity',
    'imp_wat_rec', 'imp_san_rec', 'radio', 'tv', 'fridge', 'computer', 'bcycle', 'mcycle', 'car',
    'agriland', 'area_agriland']), 'null')
  FROM complete_persons
)
SELECT filename, hhid, variable, count(DISTINCT value) AS n_values, count(*) AS members
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (filename, hhid)) INTO NAME variable VALUE value)
GROUP BY filename, hhid, variable
HAVING n_values > 1
