-- Place and gaps at the end of every race lap.
WITH placed AS (
    SELECT session_key, driver_number, lap_number, row_number() OVER field AS position,
        end_ms - min(end_ms) OVER field AS gap_to_leader_ms, end_ms - lag(end_ms) OVER field AS gap_ahead_ms
    FROM lap_ends
    WINDOW field AS (PARTITION BY session_key, lap_number ORDER BY end_ms, driver_number)
)
SELECT a.*, b.position - a.position AS places_gained
FROM placed a
LEFT JOIN placed b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
    AND a.lap_number - 1 = b.lap_number
