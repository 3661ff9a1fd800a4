-- The three cars with the best laps of each session.
WITH bests AS (
    SELECT * FROM timed_laps
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY exact_time, lap_number) = 1
)
SELECT session_key, row_number() OVER field::INT AS position, driver_number, driver_name, lap_number,
    exact_time::DOUBLE AS best_lap_sec, (exact_time - min(exact_time) OVER field)::DOUBLE AS gap_sec
FROM bests
LEFT JOIN session_roster USING (session_key, driver_number)
WINDOW field AS (PARTITION BY session_key ORDER BY exact_time, driver_number)
QUALIFY position <= 3
