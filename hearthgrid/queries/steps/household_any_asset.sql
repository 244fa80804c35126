-- uses: rolled_up_households
SELECT filename, hhid, cellphone
FROM rolled_up_households
