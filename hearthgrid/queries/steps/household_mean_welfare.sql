-- uses: rolled_up_households
SELECT filename, hhid, welfare
FROM rolled_up_households
