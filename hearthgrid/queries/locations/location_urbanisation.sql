-- uses: mapped_cells
WITH classes AS (
  SELECT code, year, loc_id, dou_class, sum(pop) AS people
  FROM mapped_cells
  WHERE pop > 0 AND dou_class IN (11, 12, 13, 21, 22, 23, 30)
  GROUP BY ALL
)
SELECT code, year, loc_id,
       100 * sum(if(dou_class = 11, people, 0)) / sum(people) AS dou_11_pop,
       100 * sum(if(dou_class = 12, people, 0)) / sum(people) AS dou_12_pop,
       100 * sum(if(dou_class = 13, people, 0)) / sum(people) AS dou_13_pop,
       100 * sum(if(dou_class = 21, people, 0)) / sum(people) AS dou_21_pop,
       100 * sum(if(dou_class = 22, people, 0)) / sum(people) AS dou_22_pop,
       100 * sum(if(dou_class = 23, people, 0)) / sum(people) AS dou_23_pop,
       100 * sum(if(dou_class = 30, people, 0)) / sum(people) AS dou_30_pop,
       first(dou_class ORDER BY people DESC, dou_class) AS main_class
FROM (SELECT DISTINCT code, year, loc_id FROM mapped_cells)
LEFT JOIN classes USING (code, year, loc_id)
GROUP BY code, year, loc_id
