-- The silver laps of race sessions.
SELECT * FROM silver_laps WHERE session_type = 'Race'
