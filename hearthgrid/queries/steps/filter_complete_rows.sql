-- uses: complete_persons
SELECT filename, hhid, pid, welfare, weight, urban FROM complete_persons
