-- Driver and team form over the races that started before each one.
WITH bests AS (
    SELECT session_key, driver_number,
        min(lap_time_seconds) / min(min(lap_time_seconds)) OVER (PARTITION BY session_key) AS ratio
    FROM timed_laps
    GROUP BY session_key, driver_number
)
SELECT session_key, driver_number,
    count(driver_name) OVER by_driver AS driver_starts,
    count(driver_name) FILTER (podium = 1) OVER by_driver AS driver_podiums,
    count(team_name) OVER by_team AS team_starts,
    count(team_name) FILTER (podium = 1) OVER by_team AS team_podiums,
    avg(ratio) FILTER (driver_name IS NOT NULL) OVER by_driver AS driver_pace,
    podium
FROM session_roster
JOIN races USING (session_key)
LEFT JOIN podium_labels USING (session_key, driver_number)
LEFT JOIN bests USING (session_key, driver_number)
WHERE driver_number IS NOT NULL AND start IS NOT NULL
WINDOW by_driver AS (PARTITION BY driver_name ORDER BY epoch_us(start) RANGE BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING),
    by_team AS (PARTITION BY team_name ORDER BY epoch_us(start) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
