-- Every record of every usable attempt.
SELECT response_id, base_url, endpoint, params, fetched_at, is_last,
    unnest(items) AS record, CAST(generate_subscripts(items, 1) - 1 AS INT) AS record_index
FROM judged_responses
