-- Repeated and conflicting keys per raw table.
WITH entries (table_name, parts, content) AS (
    SELECT 'raw_meetings', [meeting_key], to_json(t) FROM raw_meetings t
    UNION ALL SELECT 'raw_sessions', [session_key], to_json(t) FROM raw_sessions t
    UNION ALL SELECT 'raw_drivers', [session_key, driver_number], to_json(t) FROM raw_drivers t
    UNION ALL SELECT 'raw_laps', [session_key, driver_number, lap_number], to_json(t)
        FROM (SELECT * EXCLUDE (received_at) FROM raw_laps) t
    UNION ALL SELECT 'raw_pit_stops', [session_key, driver_number, lap_number], to_json(t) FROM raw_pit_stops t
    UNION ALL SELECT 'raw_weather', [session_key, epoch_us(measured_at)], to_json(t) FROM raw_weather t
)
SELECT table_name,
    count(parts) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT unnest(['raw_meetings', 'raw_sessions', 'raw_drivers', 'raw_laps', 'raw_pit_stops', 'raw_weather'])
        AS table_name
)
LEFT JOIN (
    SELECT table_name, parts, count(*) AS copies, count(DISTINCT content) AS versions
    FROM entries
    WHERE list_count(parts) = len(parts)
    GROUP BY ALL
) USING (table_name)
GROUP BY table_name
