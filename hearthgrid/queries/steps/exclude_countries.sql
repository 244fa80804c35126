FROM location_cells WHERE code <> 'FJI'
