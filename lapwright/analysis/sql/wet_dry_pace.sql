-- Mean lap time per circuit in wet and in dry races.
SELECT circuit,
    count(DISTINCT session_key) FILTER (wet) AS wet_races,
    count(DISTINCT session_key) FILTER (NOT wet) AS dry_races,
    avg(lap_time_seconds) FILTER (wet) AS wet_avg_lap_sec,
    avg(lap_time_seconds) FILTER (NOT wet) AS dry_avg_lap_sec,
    wet_avg_lap_sec / dry_avg_lap_sec AS wet_to_dry_ratio
FROM timed_laps
JOIN races USING (session_key)
JOIN (SELECT session_key, had_rain = 1 AS wet FROM session_weather) USING (session_key)
GROUP BY circuit
