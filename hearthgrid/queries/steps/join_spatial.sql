-- uses: rolled_up_households, dated_spatial
SELECT h.filename, hhid, code, year, h.urban, loc_id, int_date, ttime_health
FROM rolled_up_households h LEFT JOIN dated_spatial USING (code, year, hhid)
