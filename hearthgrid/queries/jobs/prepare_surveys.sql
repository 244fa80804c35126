-- uses: resolve_survey_modules, dated_spatial, gate_interview_month
-- uses: gate_poverty_rate, household_conflicts
WITH matched AS (
  SELECT m.code, m.year, count(*) AS n_persons, count(DISTINCT [pid]) AS n_pids,
         count(DISTINCT [p.hhid]) AS n_households
  FROM resolve_survey_modules m
  JOIN complete_persons p ON p.filename = person_file
  LEFT JOIN dated_spatial s
    ON s.filename = spatial_file AND s.code = p.code AND s.year = p.year AND s.hhid = p.hhid
  GROUP BY m.code, m.year
), verdicts AS (
  SELECT *, CASE WHEN registered THEN 'registered'
                 WHEN spatial_file IS NULL THEN 'no_spatial'
                 WHEN NOT months.passed THEN 'missing_months'
                 WHEN n_persons IS NULL THEN 'no_persons'
                 WHEN n_pids < n_persons THEN 'repeated_pid'
                 WHEN NOT person_passed THEN 'person_rate'
                 WHEN person_file IN (SELECT filename FROM household_conflicts) THEN 'repeated_hhid'
                 WHEN NOT household_passed THEN 'household_rate'
                 WHEN cell_file IS NULL THEN 'no_cells'
                 ELSE 'accepted' END AS status
  FROM survey_work_list
  JOIN resolve_survey_modules USING (code, year)
  LEFT JOIN matched USING (code, year)
  LEFT JOIN gate_interview_month months ON months.filename = spatial_file
  LEFT JOIN gate_poverty_rate rates ON rates.filename = person_file
)
SELECT code, year, status, if(status = 'accepted', n_persons, 0) AS n_ind,
       if(status = 'accepted', n_households, 0) AS n_hh,
       if(status = 'accepted', cell_rows, 0) AS n_h3
FROM verdicts
