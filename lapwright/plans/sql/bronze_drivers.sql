-- The rosters of the race sessions.
SELECT TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key,
    TRY_CAST(record ->> 'driver_number' AS BIGINT) AS driver_number,
    record ->> 'full_name' AS full_name,
    record ->> 'name_acronym' AS name_acronym,
    record ->> 'team_name' AS team_name,
    record ->> 'team_colour' AS team_colour,
    record ->> 'country_code' AS country_code
FROM needed_records
WHERE endpoint = 'drivers'
