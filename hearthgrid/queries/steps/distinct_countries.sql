SELECT DISTINCT code FROM household_spatial
