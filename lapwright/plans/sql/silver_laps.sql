-- Valid laps with their roster entry and session labels.
SELECT l.session_key, l.driver_number, TRY_CAST(lap_number AS INT) AS lap_number,
    duration_sector_1, duration_sector_2, duration_sector_3, lap_duration, is_pit_out_lap,
    started_at, trap_speed, received_at,
    driver_name, driver_code, team_name, team_colour, driver_country_code,
    session_type, meeting_name, location AS meeting_location, country_name, year, circuit_short_name AS circuit,
    lap_time_seconds, CAST(is_pit_out_lap AS INT) AS is_pit_lap
FROM timed_laps l
LEFT JOIN session_roster USING (session_key, driver_number)
LEFT JOIN silver_sessions USING (session_key)
