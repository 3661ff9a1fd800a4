-- Stops without an out-lap, and out-laps without a stop.
WITH exits AS (
    SELECT session_key, driver_number, lap_number - 1 AS stop_lap
    FROM raw_laps
    WHERE is_pit_out_lap AND session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
)
SELECT *, 'no_stop' AS problem FROM (SELECT * FROM exits EXCEPT SELECT * FROM stop_laps)
UNION ALL
SELECT *, 'no_out_lap' FROM (SELECT * FROM stop_laps EXCEPT SELECT * FROM exits)
