-- Mean conditions and a rain flag per session.
SELECT session_key,
    round(favg(air_temperature)::DECIMAL(28, 10), 1)::DOUBLE AS avg_air_temp,
    round(favg(track_temperature)::DECIMAL(28, 10), 1)::DOUBLE AS avg_track_temp,
    round(favg(humidity)::DECIMAL(28, 10), 1)::DOUBLE AS avg_humidity,
    round(favg(wind_speed)::DECIMAL(28, 10), 1)::DOUBLE AS avg_wind_speed,
    max(CASE WHEN rainfall = 1 THEN 1 ELSE 0 END) AS had_rain
FROM raw_weather
GROUP BY session_key
