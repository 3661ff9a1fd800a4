-- The five least silver sessions.
SELECT session_key, session_type, meeting_name, circuit_short_name, country_name, year, date_start
FROM silver_sessions
ORDER BY ALL
LIMIT 5
