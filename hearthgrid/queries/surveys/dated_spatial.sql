SELECT * REPLACE (hhid::VARCHAR AS hhid),
       try(make_date(int_year, int_month, coalesce(int_day, 1))) AS int_date,
       date_trunc('month', int_date)::DATE AS timestamp
FROM household_spatial
