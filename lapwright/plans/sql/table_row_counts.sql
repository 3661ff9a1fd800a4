-- The size of each table of a data folder.
SELECT 'raw_meetings' AS table_name, count(*) AS row_count FROM raw_meetings
UNION ALL SELECT 'raw_sessions', count(*) FROM raw_sessions
UNION ALL SELECT 'raw_drivers', count(*) FROM raw_drivers
UNION ALL SELECT 'raw_laps', count(*) FROM raw_laps
UNION ALL SELECT 'raw_pit_stops', count(*) FROM raw_pit_stops
UNION ALL SELECT 'raw_weather', count(*) FROM raw_weather
UNION ALL SELECT 'podium_labels', count(*) FROM podium_labels
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
