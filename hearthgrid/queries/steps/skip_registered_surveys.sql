SELECT code, year, filename, count(*) AS n_rows
FROM household_spatial ANTI JOIN (FROM survey_registry WHERE source = 'GMD') USING (code, year)
GROUP BY ALL
