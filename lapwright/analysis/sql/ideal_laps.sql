-- Each car's best lap and best sectors.
SELECT session_key, driver_number,
    round(min(lap_time_seconds), 3) AS best_lap_sec,
    round(min(duration_sector_1) FILTER (duration_sector_1 > 0), 3) AS best_sector_1,
    round(min(duration_sector_2) FILTER (duration_sector_2 > 0), 3) AS best_sector_2,
    round(min(duration_sector_3) FILTER (duration_sector_3 > 0), 3) AS best_sector_3,
    round(best_sector_1 + best_sector_2 + best_sector_3, 3) AS ideal_lap_sec,
    round(best_lap_sec - ideal_lap_sec, 3) AS unused_sec
FROM timed_laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
GROUP BY session_key, driver_number
