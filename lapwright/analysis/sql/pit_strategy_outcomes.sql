-- Podium rate by circuit and number of stops.
SELECT circuit, coalesce(stops, 0) AS stop_count, count(*) AS starts, count(*) FILTER (podium = 1) AS podiums,
    podiums / starts AS podium_rate, avg(first_stop) AS avg_first_stop_lap
FROM podium_labels
JOIN races USING (session_key)
LEFT JOIN (
    SELECT session_key, driver_number, count(DISTINCT lap_number) AS stops, min(lap_number) AS first_stop
    FROM raw_pit_stops
    GROUP BY ALL
) USING (session_key, driver_number)
WHERE session_key IN (SELECT session_key FROM raw_pit_stops)
GROUP BY circuit, stop_count
