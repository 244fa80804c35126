-- uses: unit_outcomes
SELECT code, year, male, sum(weight) AS population,
       sum(weight * (employed + unemployed)) / sum(weight) AS participation_rate,
       sum(weight * unemployed) / sum(weight) FILTER (lstatus < 3) AS unemployment_rate,
       sum(weight * employed * selfemployed)
         / sum(weight) FILTER (employed = 1 AND selfemployed IS NOT NULL) AS selfemployed_share,
       sum(weight * employed * agriculture)
         / sum(weight) FILTER (employed = 1 AND agriculture IS NOT NULL) AS agriculture_share,
       sum(weight * employed * poor_300ln)
         / sum(weight) FILTER (employed = 1 AND poor_300ln IS NOT NULL) AS working_poverty_rate
FROM unit_outcomes
WHERE unit = 'ind' AND weight > 0 AND age >= 15 AND age < 65 AND lstatus IN (1, 2, 3)
GROUP BY code, year, male
