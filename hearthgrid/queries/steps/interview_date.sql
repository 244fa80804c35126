-- uses: dated_spatial
SELECT code, year, hhid, int_year, int_month, int_day, int_date FROM dated_spatial
