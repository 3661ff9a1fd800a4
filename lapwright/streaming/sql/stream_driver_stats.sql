-- Unrounded season pace per driver and team.
SELECT driver_name, team_name, year, count(DISTINCT session_key) AS races, count(*) AS laps,
    avg(lap_time_seconds) AS avg_lap_sec, min(lap_time_seconds) AS best_lap_sec,
        stddev_samp(lap_time_seconds) AS lap_stddev
FROM timed_laps
JOIN races USING (session_key)
LEFT JOIN session_roster USING (session_key, driver_number)
GROUP BY ALL
