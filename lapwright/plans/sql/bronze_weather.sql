-- The weather readings of the race sessions.
SELECT session_key, air_temperature, track_temperature, humidity, wind_speed, rainfall
FROM needed_requests
JOIN weather_records USING (base_url, endpoint, params)
WHERE is_last
