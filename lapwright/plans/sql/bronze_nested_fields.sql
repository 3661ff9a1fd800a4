-- The list and object fields of the loaded laps.
SELECT TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'driver_number' AS BIGINT) AS driver_number,
    TRY_CAST(record ->> 'lap_number' AS BIGINT) AS lap_number,
    CASE WHEN json_type(record -> 'segments') = 'ARRAY' THEN [
        CASE WHEN TRY_CAST(item AS DOUBLE) % 1 = 0 THEN TRY_CAST(item AS BIGINT) END
        FOR item IN json_extract_string(record, '$.segments[*]')
    ] END AS segments,
    record ->> '$.tyre.compound' AS tyre_compound
FROM needed_records
WHERE endpoint = 'laps'
