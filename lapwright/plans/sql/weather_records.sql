-- The records of the weather endpoint, typed.
SELECT * EXCLUDE (record),
    TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'air_temperature' AS DOUBLE) AS air_temperature,
    TRY_CAST(record ->> 'track_temperature' AS DOUBLE) AS track_temperature,
    TRY_CAST(record ->> 'humidity' AS DOUBLE) AS humidity,
    TRY_CAST(record ->> 'wind_speed' AS DOUBLE) AS wind_speed,
    TRY_CAST(record ->> 'rainfall' AS BIGINT) AS rainfall
FROM response_records
WHERE endpoint = 'weather'
