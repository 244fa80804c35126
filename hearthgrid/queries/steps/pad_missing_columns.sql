SELECT *, NULL::VARCHAR AS subnatid3, NULL::INT AS piped FROM persons
