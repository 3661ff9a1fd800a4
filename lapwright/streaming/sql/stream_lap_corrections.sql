-- The stream ends with the last received version of each lap.
SELECT * FROM current_laps
