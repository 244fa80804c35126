-- uses: person_welfare
SELECT code, year, count(*) AS n_persons, sum(weight) AS population,
       if(count(COLUMNS('^poor_(\d+)ln$')) = count(*),
          sum(weight * COLUMNS('^poor_(\d+)ln$')) / nullif(sum(weight), 0), NULL) AS 'rate_\1'
FROM person_welfare
GROUP BY code, year
