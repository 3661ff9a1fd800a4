-- The size of every table after a run from the API; null if any request fails.
WITH sessions AS (
    SELECT s.*, meeting_name FROM bronze_sessions s LEFT JOIN bronze_meetings USING (meeting_key)
), entries AS (
    SELECT * FROM bronze_drivers
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY full_name, name_acronym, team_name) = 1
), laps AS (
    SELECT * FROM bronze_laps
    LEFT JOIN entries USING (session_key, driver_number)
    LEFT JOIN sessions USING (session_key)
    WHERE coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) > 0
), sizes AS (
    SELECT table_name, row_count FROM bronze_refresh
    UNION ALL SELECT 'silver_sessions', count(*) FROM sessions
    UNION ALL SELECT 'silver_laps', count(*) FROM laps
    UNION ALL SELECT 'gold_driver_stats', count(DISTINCT (full_name, name_acronym, team_name, year))
        FROM laps WHERE session_type = 'Race'
    UNION ALL SELECT 'gold_circuit_stats',
        count(DISTINCT (session_key, circuit_short_name, meeting_name, country_name, year))
        FROM laps WHERE session_type = 'Race'
    UNION ALL SELECT 'gold_constructor_performance', count(DISTINCT (team_name, year))
        FROM bronze_pit_stops LEFT JOIN entries USING (session_key, driver_number)
            LEFT JOIN sessions USING (session_key)
)
SELECT table_name, CASE WHEN (SELECT sum(failed_requests) FROM bronze_refresh) = 0 THEN row_count END AS row_count
FROM sizes
