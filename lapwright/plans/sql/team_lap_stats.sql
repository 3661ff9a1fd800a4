-- Race pace per team and season.
SELECT team_name, year,
    count(*) AS team_total_laps,
    round(favg(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS team_avg_lap_time,
    round(stddev_samp(lap_time_seconds)::DECIMAL(28, 10), 3)::DOUBLE AS team_lap_consistency
FROM race_laps
GROUP BY ALL
