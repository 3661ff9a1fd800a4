-- By how many percent each car's median lap exceeds its race's, with its driver and team.
SELECT driver_name, team_name, 100 * (ratio - 1) AS percent_slower
FROM race_pace
JOIN session_roster USING (session_key, driver_number)
WHERE driver_name IS NOT NULL AND team_name IS NOT NULL
