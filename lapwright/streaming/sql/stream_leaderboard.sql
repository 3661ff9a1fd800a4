-- The final running order of each session.
WITH cars AS (
    SELECT *, min(seconds) FILTER (seconds > 0) OVER (PARTITION BY session_key, driver_number) AS best_lap_sec
    FROM (SELECT *, coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) AS seconds
        FROM raw_laps)
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND started_at IS NOT NULL
        AND TRY_CAST(lap_number AS INT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number DESC, started_at) = 1
)
SELECT session_key, driver_number,
    row_number() OVER (PARTITION BY session_key ORDER BY lap_number DESC, started_at, driver_number) AS position,
    lap_number AS current_lap, started_at AS lap_started_at, best_lap_sec
FROM cars
