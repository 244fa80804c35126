-- uses: rolled_up_households
SELECT filename, hhid, literacy, educat7, educat5, educat4
FROM rolled_up_households
