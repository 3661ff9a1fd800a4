-- The median time that a stop costs at each circuit.
SELECT circuit, count(*) AS stops,
    round(median(a.lap_time_seconds + b.lap_time_seconds - 2 * usual), 4) AS median_loss_sec
FROM (SELECT *, median(lap_time_seconds) OVER (PARTITION BY session_key, driver_number) AS usual FROM kept_laps) a
JOIN stop_laps USING (session_key, driver_number, lap_number)
JOIN races USING (session_key)
JOIN kept_laps b ON b.session_key = a.session_key AND b.driver_number = a.driver_number
    AND b.lap_number = a.lap_number + 1
GROUP BY circuit
