-- All race lap times of each circuit and season in order, which the sketched percentiles come from.
SELECT circuit, year, list(lap_time_seconds ORDER BY lap_time_seconds) AS times
FROM timed_laps
JOIN races USING (session_key)
GROUP BY ALL
