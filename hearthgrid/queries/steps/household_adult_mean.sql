-- uses: rolled_up_households
SELECT filename, hhid, educy
FROM rolled_up_households
