-- Every lap row with a positive time, as a double and as an exact decimal.
SELECT *,
    coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) AS lap_time_seconds,
    CAST(round(lap_time_seconds, 3) AS DECIMAL(18, 6)) AS exact_time
FROM raw_laps
WHERE lap_time_seconds > 0
