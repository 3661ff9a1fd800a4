-- Every stop with its team and season.
SELECT p.*, team_name, year
FROM raw_pit_stops p
LEFT JOIN session_roster USING (session_key, driver_number)
LEFT JOIN silver_sessions USING (session_key)
