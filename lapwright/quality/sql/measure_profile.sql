-- Counts, range, mean and deviation of each numeric measure.
WITH cells AS (
    SELECT 'raw_laps' AS table_name, column_name, value
    FROM (SELECT * REPLACE (trap_speed::DOUBLE AS trap_speed) FROM raw_laps)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (duration_sector_1, duration_sector_2, duration_sector_3, lap_duration, trap_speed)
    )
    UNION ALL SELECT 'raw_pit_stops', 'pit_duration', pit_duration FROM raw_pit_stops
    UNION ALL SELECT 'raw_weather', column_name, value
    FROM (SELECT * REPLACE (rainfall::DOUBLE AS rainfall) FROM raw_weather)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (air_temperature, track_temperature, humidity, wind_speed,
        rainfall))
), measures (table_name, column_name) AS (
    SELECT 'raw_laps', unnest(['duration_sector_1', 'duration_sector_2', 'duration_sector_3', 'lap_duration',
        'trap_speed'])
    UNION ALL SELECT 'raw_pit_stops', 'pit_duration'
    UNION ALL SELECT 'raw_weather', unnest(['air_temperature', 'track_temperature', 'humidity', 'wind_speed',
        'rainfall'])
)
SELECT table_name, column_name,
    count(value) AS filled, count(cells.column_name) - count(value) AS null_rows,
    count(*) FILTER (value <= 0) AS not_positive, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM measures
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
