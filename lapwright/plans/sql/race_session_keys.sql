-- The key of every race session row.
SELECT session_key FROM raw_sessions WHERE session_type = 'Race'
