-- Race pace for every subset of season, circuit and team.
SELECT grouping(year, circuit, team_name)::INT AS rolled_up, year, circuit, team_name,
    count(*) AS laps, count(DISTINCT session_key) AS races,
    avg(lap_time_seconds) AS avg_lap_sec, min(lap_time_seconds) AS best_lap_sec
FROM timed_laps
JOIN races USING (session_key)
LEFT JOIN session_roster USING (session_key, driver_number)
GROUP BY CUBE (year, circuit, team_name)
HAVING count(*) > 0
