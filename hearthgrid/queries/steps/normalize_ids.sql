SELECT * REPLACE (hhid::VARCHAR AS hhid) FROM household_spatial
