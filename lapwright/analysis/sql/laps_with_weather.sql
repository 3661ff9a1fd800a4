-- Each timed lap with the latest reading of the 300 seconds up to its start.
SELECT l.session_key, driver_number, lap_number, started_at, lap_time_seconds,
    measured_at, air_temperature, track_temperature, rainfall
FROM (SELECT *, row_number() OVER () AS lap_id FROM timed_laps) l
LEFT JOIN raw_weather w
    ON w.session_key = l.session_key AND epoch_us(started_at) - epoch_us(measured_at) BETWEEN 0 AND 300000000
QUALIFY row_number() OVER (
    PARTITION BY lap_id ORDER BY measured_at DESC, air_temperature, track_temperature, humidity, wind_speed, rainfall
) = 1
