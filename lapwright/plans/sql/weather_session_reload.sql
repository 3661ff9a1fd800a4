-- The fetched readings, and the stored ones of all other sessions.
WITH fetched AS (
    SELECT session_key, air_temperature, track_temperature, humidity, wind_speed, rainfall
    FROM weather_records
    WHERE is_last AND session_key IS NOT NULL
)
SELECT *, true AS reloaded FROM fetched
UNION ALL
SELECT * EXCLUDE (measured_at), false FROM raw_weather ANTI JOIN fetched USING (session_key)
