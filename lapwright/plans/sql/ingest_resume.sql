-- The answer to each needed request after a restart, and whether it was kept from the stopped run.
WITH landed AS (
    SELECT * FROM judged_responses
    WHERE fetched_at >= TIMESTAMPTZ '2026-01-05 00:00:00Z' AND fetched_at < TIMESTAMPTZ '2026-01-05 12:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY base_url, endpoint, params ORDER BY fetched_at DESC, response_id DESC) = 1
), answers AS (
    SELECT * FROM (
        SELECT *, true AS reused FROM landed WHERE records IS NOT NULL
        UNION ALL
        SELECT *, false FROM judged_responses WHERE is_last
    )
    QUALIFY row_number() OVER (PARTITION BY base_url, endpoint, params ORDER BY reused DESC) = 1
), needed AS (
    SELECT * FROM season_requests
    UNION
    SELECT base_url, unnest(['drivers', 'laps', 'pit', 'weather']), 'session_key=' || (record ->> 'session_key')
    FROM (
        SELECT base_url, unnest(items) AS record
        FROM season_requests JOIN answers USING (base_url, endpoint, params)
        WHERE endpoint = 'sessions'
    )
    WHERE (record ->> 'session_type') = 'Race' AND (record ->> 'session_key') IS NOT NULL
)
SELECT base_url, endpoint, params, coalesce(reused, false) AS reused, response_id,
    CASE WHEN response_id IS NULL THEN 0 ELSE records END AS records
FROM needed
LEFT JOIN answers USING (base_url, endpoint, params)
