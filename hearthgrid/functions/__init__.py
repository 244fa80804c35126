"""Column expressions: recodes, prices, dates, names, grid ids and statistics."""
