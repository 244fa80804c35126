SELECT *, code || '_' || year || '_h3' AS dataset FROM location_cells
