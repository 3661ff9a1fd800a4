-- Each lap's mean over five lap numbers, and its change from the lap before.
SELECT a.session_key, a.driver_number, a.lap_number, a.lap_time_seconds,
    count(*) AS window_laps,
    avg(b.lap_time_seconds) AS rolling_avg_sec,
    round(a.lap_time_seconds - max(b.lap_time_seconds) FILTER (b.lap_number = a.lap_number - 1), 3) AS change_sec
FROM kept_laps a
JOIN kept_laps b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
    AND b.lap_number BETWEEN a.lap_number - 4 AND a.lap_number
GROUP BY a.session_key, a.driver_number, a.lap_number, a.lap_time_seconds
