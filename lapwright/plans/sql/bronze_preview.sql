-- The five least raw laps.
SELECT * FROM raw_laps ORDER BY ALL LIMIT 5
