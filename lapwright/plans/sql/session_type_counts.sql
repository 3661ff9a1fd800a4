-- Sessions per type, most frequent first.
SELECT session_type, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, session_type) AS position
FROM raw_sessions
GROUP BY session_type
