-- uses: unit_outcomes
SELECT filename, hhid, pid, solidcookfuel, internet_access, ownhouse_secure, renthouse,
       roof_finished, wall_finished, floor_finished
FROM unit_outcomes
WHERE unit = 'ind'
