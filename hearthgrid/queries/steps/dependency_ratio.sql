-- uses: rolled_up_households
SELECT filename, hhid, depend
FROM rolled_up_households
