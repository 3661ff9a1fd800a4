-- Season pace per driver and team. Results pass through a decimal so that ties round up.
SELECT driver_name, driver_code, team_name, year,
    count(DISTINCT session_key) AS races,
    count(lap_number) AS total_laps,
    round(favg(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS avg_lap_time_sec,
    round(min(lap_time_seconds), 3) AS best_lap_time_sec,
    round(stddev_samp(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS lap_time_stddev,
    round(favg(duration_sector_1)::DECIMAL(28, 10), 3)::DOUBLE AS avg_sector_1,
    round(favg(duration_sector_2)::DECIMAL(28, 10), 3)::DOUBLE AS avg_sector_2,
    round(favg(duration_sector_3)::DECIMAL(28, 10), 3)::DOUBLE AS avg_sector_3,
    sum(is_pit_lap)::BIGINT AS total_pit_laps
FROM race_laps
GROUP BY ALL
