-- uses: unit_outcomes
SELECT filename, hhid, pid, roof_finished, wall_finished, floor_finished
FROM unit_outcomes
WHERE unit = 'ind'
