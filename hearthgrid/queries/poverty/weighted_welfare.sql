-- uses: unit_outcomes
SELECT code, year, subnatid1, urban, strata, psu, weight, welf_ppp_2021 AS y, poor_300ln AS poor
FROM unit_outcomes
WHERE unit = 'ind' AND weight > 0 AND welf_ppp_2021 IS NOT NULL
