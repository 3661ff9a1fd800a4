-- Race laps within 107% of the race's median, without first, in- and out-laps.
SELECT session_key, driver_number, lap_number, exact_time::DOUBLE AS lap_time_seconds, middle::DOUBLE AS session_median
FROM (SELECT *, median(exact_time) OVER (PARTITION BY session_key) AS middle FROM kept_laps)
JOIN races USING (session_key)
ANTI JOIN stop_laps USING (session_key, driver_number, lap_number)
WHERE lap_number > 1 AND is_pit_out_lap IS NOT TRUE AND exact_time <= 1.07 * middle
