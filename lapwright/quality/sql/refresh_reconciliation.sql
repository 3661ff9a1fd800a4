-- The rows of each raw table that a refresh would keep, add and lose.
WITH stored_sessions AS (
    SELECT * EXCLUDE (session_name) FROM raw_sessions
), stored_laps AS (
    SELECT * EXCLUDE (started_at, trap_speed, received_at) FROM raw_laps
), stored_stops AS (
    SELECT * EXCLUDE (lap_number, entered_at) FROM raw_pit_stops
), stored_weather AS (
    SELECT * EXCLUDE (measured_at) FROM raw_weather
), sides (table_name, entity_key, content, is_stored) AS (
    SELECT 'raw_meetings', meeting_key, to_json(t), true FROM raw_meetings t
    UNION ALL SELECT 'raw_meetings', meeting_key, to_json(t), false FROM bronze_meetings t
    UNION ALL SELECT 'raw_sessions', session_key, to_json(t), true FROM stored_sessions t
    UNION ALL SELECT 'raw_sessions', session_key, to_json(t), false FROM bronze_sessions t
    UNION ALL SELECT 'raw_drivers', session_key, to_json(t), true FROM raw_drivers t
    UNION ALL SELECT 'raw_drivers', session_key, to_json(t), false FROM bronze_drivers t
    UNION ALL SELECT 'raw_laps', session_key, to_json(t), true FROM stored_laps t
    UNION ALL SELECT 'raw_laps', session_key, to_json(t), false FROM bronze_laps t
    UNION ALL SELECT 'raw_pit_stops', session_key, to_json(t), true FROM stored_stops t
    UNION ALL SELECT 'raw_pit_stops', session_key, to_json(t), false FROM bronze_pit_stops t
    UNION ALL SELECT 'raw_weather', session_key, to_json(t), true FROM stored_weather t
    UNION ALL SELECT 'raw_weather', session_key, to_json(t), false FROM bronze_weather t
), balance AS (
    SELECT table_name, entity_key, content, count(*) FILTER (is_stored) AS s, count(*) FILTER (NOT is_stored) AS f
    FROM sides GROUP BY ALL
)
SELECT table_name, entity_key, sum(s)::BIGINT AS stored_rows, sum(f)::BIGINT AS fetched_rows,
    sum(least(s, f))::BIGINT AS kept_rows, fetched_rows - kept_rows AS added_rows, stored_rows - kept_rows AS lost_rows,
    CASE WHEN stored_rows = 0 THEN 'new' WHEN fetched_rows = 0 THEN 'gone'
        WHEN added_rows + lost_rows = 0 THEN 'same' ELSE 'changed' END AS outcome
FROM balance
GROUP BY table_name, entity_key
