-- Conditions over ten-minute windows that start every five minutes.
SELECT session_key, to_timestamp(start_second) AS window_start, count(*) AS readings,
    avg(track_temperature) AS avg_track_temp, max(wind_speed) AS max_wind_speed,
    max(CASE WHEN rainfall = 1 THEN 1 ELSE 0 END) AS had_rain
FROM (SELECT *, (floor(epoch(measured_at) / 300) - unnest([0, 1])) * 300 AS start_second FROM raw_weather)
WHERE session_key IS NOT NULL AND measured_at IS NOT NULL
GROUP BY session_key, start_second
