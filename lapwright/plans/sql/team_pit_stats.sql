-- Stop count, speed and consistency per team and season.
SELECT team_name, year,
    count(*) AS total_pit_stops,
    round(favg(pit_duration)::DECIMAL(28, 10), 3)::DOUBLE AS avg_pit_duration_sec,
    round(min(pit_duration), 3) AS fastest_pit_stop_sec,
    round(stddev_samp(pit_duration)::DECIMAL(28, 10), 3)::DOUBLE AS pit_stop_consistency,
    count(DISTINCT driver_number) AS drivers_fielded
FROM pit_stops_enriched
GROUP BY ALL
