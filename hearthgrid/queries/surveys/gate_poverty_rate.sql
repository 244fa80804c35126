-- uses: unit_outcomes
WITH rates AS (
  SELECT filename, unit,
         if(count(poor_300ln) = count(*), sum(weight * poor_300ln) / nullif(sum(weight), 0), NULL)
           AS rate
  FROM unit_outcomes
  GROUP BY filename, unit
)
SELECT filename, p.rate AS person_rate, h.rate AS household_rate, headcount AS published,
       coalesce(round_even(p.rate, 1) = round_even(headcount, 1), headcount IS NULL)
         AS person_passed,
       coalesce(round_even(h.rate, 1) = round_even(headcount, 1), headcount IS NULL)
         AS household_passed,
       coalesce(round_even(h.rate, 2) = round_even(headcount, 2), headcount IS NULL)
         AS strict_passed
FROM (FROM rates WHERE unit = 'ind') p
JOIN (FROM rates WHERE unit = 'hh') h USING (filename)
LEFT JOIN published_rates ON code = filename[1:3] AND year = filename[5:8]::INT
