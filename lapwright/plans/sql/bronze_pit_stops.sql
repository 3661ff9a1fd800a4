-- The pit stops of the race sessions.
SELECT TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'driver_number' AS BIGINT) AS driver_number,
    TRY_CAST(record ->> 'pit_duration' AS DOUBLE) AS pit_duration
FROM needed_records
WHERE endpoint = 'pit'
