-- The ten driver rows of 2024 with the lowest mean lap time.
SELECT row_number() OVER (ORDER BY avg_lap_time_sec, driver_name, driver_code, team_name)::INT AS position, *
FROM gold_driver_stats
WHERE year = 2024
QUALIFY position <= 10
