-- Requests, failures, records and field names per bronze table, and what becomes of it.
WITH tallies AS (
    SELECT endpoint, count(*) AS requests, sum(records) AS records,
        count(*) FILTER (response_id IS NOT NULL AND records IS NULL) AS failures
    FROM needed_requests
    LEFT JOIN (SELECT * FROM judged_responses WHERE is_last) USING (base_url, endpoint, params)
    GROUP BY endpoint
), names AS (
    SELECT endpoint, unnest(list_append(json_keys(record), CASE WHEN endpoint = 'meetings' THEN 'year' END)) AS name
    FROM needed_records
)
SELECT 'bronze_' || CASE endpoint WHEN 'pit' THEN 'pit_stops' ELSE endpoint END AS table_name,
    coalesce(requests, 0) AS requests,
    coalesce(failures, 0) AS failed_requests,
    CAST(coalesce(records, 0) AS BIGINT) AS row_count,
    coalesce(fields, 0) AS column_count,
    CASE WHEN sum(failures) OVER () > 0 THEN 'failed' WHEN records > 0 THEN 'written' ELSE 'skipped' END AS outcome
FROM (SELECT unnest(['meetings', 'sessions', 'drivers', 'laps', 'pit', 'weather']) AS endpoint)
LEFT JOIN tallies USING (endpoint)
LEFT JOIN (SELECT endpoint, count(DISTINCT name) AS fields FROM names GROUP BY endpoint) USING (endpoint)
