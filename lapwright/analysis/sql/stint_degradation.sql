-- Each car's stints, with mean time and slope.
WITH numbered AS (
    SELECT *,
        1 + count(*) FILTER (is_pit_out_lap) OVER (PARTITION BY session_key, driver_number
            ORDER BY lap_number) AS stint,
        coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) AS seconds,
        seconds > 0 AND is_pit_out_lap IS NOT TRUE AS counts
    FROM current_laps
)
SELECT session_key, driver_number, stint,
    min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
    count(*) FILTER (counts) AS timed_laps,
    avg(seconds) FILTER (counts) AS avg_lap_sec,
    CASE WHEN timed_laps >= 3 THEN regr_slope(seconds, lap_number) FILTER (counts) END AS slope_sec_per_lap
FROM numbered
GROUP BY session_key, driver_number, stint
