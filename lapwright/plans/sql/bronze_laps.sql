-- The laps of the race sessions.
SELECT session_key, driver_number, lap_number,
    duration_sector_1, duration_sector_2, duration_sector_3, lap_duration, is_pit_out_lap
FROM needed_requests
JOIN lap_records USING (base_url, endpoint, params)
WHERE is_last
