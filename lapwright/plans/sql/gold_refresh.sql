-- The number of race laps and the size of each gold table.
SELECT 'race_laps' AS table_name, count(*) AS row_count FROM race_laps
UNION ALL SELECT 'gold_driver_stats', count(*) FROM gold_driver_stats
UNION ALL SELECT 'gold_circuit_stats', count(*) FROM gold_circuit_stats
UNION ALL SELECT 'gold_constructor_performance', count(*) FROM gold_constructor_performance
