-- When each usable race lap ended, in milliseconds since the epoch.
SELECT session_key, driver_number, lap_number,
    (epoch_us(started_at) + round(lap_time_seconds * 1e6)::BIGINT + 500) // 1000 AS end_ms
FROM kept_laps
JOIN races USING (session_key)
WHERE started_at IS NOT NULL AND TRY_CAST(lap_number AS INT) IS NOT NULL
