-- uses: prepare_surveys, survey_work_list
FROM survey_registry
UNION ALL
SELECT countryname, code, year, survname, unnest(['ind', 'hh']), unnest([n_ind, n_hh]), 'GMD'
FROM prepare_surveys JOIN survey_work_list USING (code, year)
WHERE status = 'accepted'
