-- The last received version of each lap.
SELECT *
FROM raw_laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, lap_number
    ORDER BY received_at DESC, duration_sector_1, duration_sector_2, duration_sector_3,
        lap_duration, is_pit_out_lap, started_at, trap_speed
) = 1
