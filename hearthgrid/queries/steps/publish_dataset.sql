SELECT code || '_' || year || '_H3' AS dataset, 'written' AS action, count(*) AS n_rows
FROM location_cells
GROUP BY ALL
