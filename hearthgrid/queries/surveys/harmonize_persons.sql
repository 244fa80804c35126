-- uses: complete_persons
SELECT filename, code, year, survname, hhid, pid, subnatid1, subnatid3, hhsize, weight, welfare,
       urban, piped
FROM complete_persons
