-- Child rows with a null key or a key that their parent table lacks.
WITH children (child_table, parent_table, key_1, key_2) AS (
    SELECT 'raw_sessions', 'raw_meetings', meeting_key, 0 FROM raw_sessions
    UNION ALL SELECT 'raw_drivers', 'raw_sessions', session_key, 0 FROM raw_drivers
    UNION ALL SELECT 'raw_laps', 'raw_sessions', session_key, 0 FROM raw_laps
    UNION ALL SELECT 'raw_pit_stops', 'raw_sessions', session_key, 0 FROM raw_pit_stops
    UNION ALL SELECT 'raw_weather', 'raw_sessions', session_key, 0 FROM raw_weather
    UNION ALL SELECT 'raw_laps', 'raw_drivers', session_key, driver_number FROM raw_laps
    UNION ALL SELECT 'raw_pit_stops', 'raw_drivers', session_key, driver_number FROM raw_pit_stops
), parents (parent_table, key_1, key_2, found) AS (
    SELECT 'raw_meetings', meeting_key, 0, true FROM raw_meetings
    UNION SELECT 'raw_sessions', session_key, 0, true FROM raw_sessions
    UNION SELECT 'raw_drivers', session_key, driver_number, true FROM raw_drivers
), links (child_table, parent_table) AS (
    VALUES ('raw_sessions', 'raw_meetings'), ('raw_drivers', 'raw_sessions'), ('raw_laps', 'raw_sessions'),
        ('raw_pit_stops', 'raw_sessions'), ('raw_weather', 'raw_sessions'),
        ('raw_laps', 'raw_drivers'), ('raw_pit_stops', 'raw_drivers')
)
SELECT child_table, parent_table,
    count(keyed) AS child_rows,
    count(*) FILTER (NOT keyed) AS null_key_rows,
    count(*) FILTER (keyed AND found IS NULL) AS orphan_rows,
    count(DISTINCT (key_1, key_2)) FILTER (keyed AND found IS NULL) AS orphan_keys
FROM links
LEFT JOIN (SELECT *, key_1 IS NOT NULL AND key_2 IS NOT NULL AS keyed FROM children) USING (child_table, parent_table)
LEFT JOIN parents USING (parent_table, key_1, key_2)
GROUP BY ALL
