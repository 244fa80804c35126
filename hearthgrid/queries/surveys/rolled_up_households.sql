-- uses: complete_persons
WITH heads AS (
  SELECT filename AS head_file, hhid AS head_hhid, male, njobs, lstatus, empstat, ocusec,
         industrycat10, industrycat4, occup, lstatus_year, empstat_year, ocusec_year,
         industrycat10_year, industrycat4_year, occup_year
  FROM complete_persons
  WHERE relationharm = 1
  QUALIFY row_number() OVER (
    PARTITION BY filename, hhid
    ORDER BY pid, male, njobs, lstatus, empstat, ocusec, industrycat10, industrycat4, occup,
             lstatus_year, empstat_year, ocusec_year, industrycat10_year, industrycat4_year,
             occup_year) = 1
), summed AS (
  SELECT filename, hhid,
         min(COLUMNS([
           'code', 'year', 'survname', 'subnatid1', 'subnatid2', 'strata', 'psu', 'hhsize', 'urban',
           'cooksource', 'internet', 'ownhouse', 'roof', 'wall', 'floor', 'rooms', 'electricity',
           'imp_wat_rec', 'imp_san_rec', 'radio', 'tv', 'fridge', 'computer', 'bcycle', 'mcycle',
           'car', 'agriland', 'area_agriland'])),
         count(*) AS members, avg(welfare) AS welfare, sum(weight) AS weight,
         sum(t_wage_total) AS t_wage_total, sum(laborincome) AS laborincome,
         max(cellphone) AS cellphone, max(literacy) FILTER (age >= 15) AS literacy,
         max(educat7) FILTER (age >= 15) AS educat7, max(educat5) FILTER (age >= 15) AS educat5,
         max(educat4) FILTER (age >= 15) AS educat4, avg(educy) FILTER (age >= 15) AS educy,
         count(*) FILTER (age < 15 OR age >= 65)
           / nullif(count(*) FILTER (age >= 15 AND age < 65), 0) AS depend
  FROM complete_persons
  GROUP BY filename, hhid
)
SELECT * EXCLUDE (head_file, head_hhid)
FROM summed LEFT JOIN heads ON filename = head_file AND hhid IS NOT DISTINCT FROM head_hhid
