-- The records of the laps endpoint, typed.
SELECT * EXCLUDE (record),
    TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'driver_number' AS BIGINT) AS driver_number,
    TRY_CAST(record ->> 'lap_number' AS BIGINT) AS lap_number,
    TRY_CAST(record ->> 'duration_sector_1' AS DOUBLE) AS duration_sector_1,
    TRY_CAST(record ->> 'duration_sector_2' AS DOUBLE) AS duration_sector_2,
    TRY_CAST(record ->> 'duration_sector_3' AS DOUBLE) AS duration_sector_3,
    TRY_CAST(record ->> 'lap_duration' AS DOUBLE) AS lap_duration,
    TRY_CAST(record ->> 'is_pit_out_lap' AS BOOLEAN) AS is_pit_out_lap
FROM response_records
WHERE endpoint = 'laps'
