-- Each lap at whose end a car came in.
SELECT DISTINCT session_key, driver_number, lap_number
FROM raw_pit_stops
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
