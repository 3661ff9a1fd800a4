-- All requests of a refresh. Those of a session that is listed twice come twice.
SELECT * FROM season_requests
UNION ALL
SELECT base_url, unnest(['drivers', 'laps', 'pit', 'weather']), 'session_key=' || (record ->> 'session_key')
FROM season_requests
JOIN response_records USING (base_url, endpoint, params)
WHERE is_last AND endpoint = 'sessions'
    AND (record ->> 'session_type') = 'Race' AND (record ->> 'session_key') IS NOT NULL
