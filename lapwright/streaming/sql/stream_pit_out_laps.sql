-- Each stop with the out-laps that began within a minute of it.
SELECT DISTINCT p.session_key, p.driver_number, entered_at, l.lap_number AS out_lap_number,
    started_at AS out_lap_started_at
FROM raw_pit_stops p
LEFT JOIN (SELECT * FROM raw_laps WHERE is_pit_out_lap AND lap_number IS NOT NULL) l
    ON l.session_key = p.session_key AND l.driver_number = p.driver_number
    AND epoch_us(started_at) - epoch_us(entered_at) BETWEEN 0 AND 60000000
WHERE p.session_key IS NOT NULL AND p.driver_number IS NOT NULL AND entered_at IS NOT NULL
