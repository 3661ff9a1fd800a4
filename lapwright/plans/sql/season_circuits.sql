-- The ten least circuit rows of 2024.
SELECT * FROM gold_circuit_stats WHERE year = 2024 ORDER BY ALL LIMIT 10
