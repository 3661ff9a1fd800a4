-- Each car's median lap in a race, and its ratio to the median of the whole field.
SELECT session_key, driver_number, year, car_median, car_median / race_median AS ratio
FROM (SELECT session_key, driver_number, median(lap_time_seconds) AS car_median FROM timed_laps GROUP BY ALL)
JOIN (SELECT session_key, median(lap_time_seconds) AS race_median FROM timed_laps GROUP BY ALL) USING (session_key)
JOIN races USING (session_key)
