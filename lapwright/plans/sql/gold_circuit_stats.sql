-- Pace, field size and weather per race session.
SELECT * EXCLUDE (session_key)
FROM (
    SELECT session_key, circuit, meeting_name, country_name, year,
        round(favg(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS avg_lap_time_sec,
        round(min(lap_time_seconds), 3) AS fastest_lap_sec,
        round(stddev_samp(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS lap_time_spread,
        count(DISTINCT driver_number) AS drivers_count,
        count(*) AS total_laps
    FROM race_laps
    GROUP BY ALL
)
LEFT JOIN session_weather USING (session_key)
