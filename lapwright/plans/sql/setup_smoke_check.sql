-- What the API has for one season's meetings, and how many are stored.
SELECT CAST(coalesce(sum(records), 0) AS BIGINT) AS meetings_fetched,
    count(*) FILTER (records IS NULL) AS failed_requests,
    (SELECT count(*) FROM raw_meetings) AS meetings_stored
FROM judged_responses
WHERE is_last AND endpoint = 'meetings' AND params = 'year=2024'
