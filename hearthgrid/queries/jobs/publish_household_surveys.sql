-- uses: prepare_households, survey_work_list, resolve_survey_modules, gate_poverty_rate
WITH widths AS (
  SELECT dataset, count(DISTINCT variable) FILTER (value <> '')::INT AS n_columns
  FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM prepare_households)
        ON COLUMNS(* EXCLUDE (dataset)) INTO NAME variable VALUE value)
  GROUP BY dataset
), contents AS (
  SELECT dataset, min(countryname) AS least_name, count(*) AS hh
  FROM prepare_households
  GROUP BY dataset
)
SELECT if(code = 'CIV', 'Côte d''Ivoire', least_name) AS countryname, code, year, hh, n_columns,
       code || '_' || year AS dataset, stem || 'ALL.dta' AS gmd_all, stem || 'SPAT.dta' AS gmd_spat
FROM survey_work_list
JOIN resolve_survey_modules USING (code, year)
JOIN gate_poverty_rate rates ON rates.filename = person_file AND strict_passed
JOIN (FROM contents JOIN widths USING (dataset)) c ON c.dataset = code || '_' || year || '_hh'
