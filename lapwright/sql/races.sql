-- One row per race session, with the least year, circuit and start among its rows.
SELECT session_key, min(year) AS year, min(circuit_short_name) AS circuit, min(date_start) AS start
FROM dated_sessions
WHERE session_type = 'Race' AND session_key IS NOT NULL
GROUP BY session_key
