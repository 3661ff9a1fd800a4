-- The finishing order of each race.
SELECT session_key, driver_number, row_number() OVER field AS position, lap_number AS last_lap,
    make_timestamptz(end_ms * 1000) AS finished_at,
    first(lap_number) OVER field - lap_number AS laps_behind,
    CASE WHEN laps_behind = 0 THEN end_ms - first(end_ms) OVER field END AS gap_ms
FROM (SELECT * FROM lap_ends QUALIFY lap_number = max(lap_number) OVER (PARTITION BY session_key, driver_number))
WINDOW field AS (PARTITION BY session_key ORDER BY lap_number DESC, end_ms, driver_number)
