-- How closely the finishing order at each circuit follows the order of qualifying times.
WITH weekends AS (
    SELECT session_key, min(meeting_key) AS meeting_key, min(circuit_short_name) AS circuit,
        bool_or(session_type = 'Qualifying') AS is_qualifying
    FROM raw_sessions GROUP BY ALL
), times AS (
    SELECT meeting_key, driver_number, round(min(lap_time_seconds), 3) AS qualifying_time
    FROM timed_laps JOIN weekends USING (session_key) WHERE is_qualifying GROUP BY ALL
), starts AS (
    SELECT session_key, circuit,
        row_number() OVER (PARTITION BY session_key ORDER BY qualifying_time, driver_number) AS grid,
        row_number() OVER (PARTITION BY session_key ORDER BY position) AS finish
    FROM race_classification JOIN weekends USING (session_key) JOIN times USING (meeting_key, driver_number)
)
SELECT circuit, count(DISTINCT session_key) AS races, count(*) AS starts,
    count(*) FILTER (grid = 1 AND finish = 1) AS pole_wins, avg(abs(grid - finish)) AS avg_places_changed,
    CASE WHEN max(grid) > 1 THEN corr(grid, finish) END AS grid_finish_correlation
FROM starts
GROUP BY circuit
