-- Track sessions as the API lists them.
SELECT TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'meeting_key' AS BIGINT) AS meeting_key,
    TRY_CAST(record ->> 'year' AS BIGINT) AS year,
    record ->> 'session_type' AS session_type,
    record ->> 'circuit_short_name' AS circuit_short_name,
    record ->> 'location' AS location,
    record ->> 'country_name' AS country_name,
    record ->> 'date_start' AS date_start,
    record ->> 'date_end' AS date_end
FROM needed_records
WHERE endpoint = 'sessions'
