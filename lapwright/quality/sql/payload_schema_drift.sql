-- The fields that only one of two consecutive answers has.
WITH shapes AS (
    SELECT response_id, base_url, endpoint, fetched_at, list_distinct(flatten(list(json_keys(record)))) AS fields
    FROM response_records
    GROUP BY ALL
), neighbours AS (
    SELECT *, lag(response_id) OVER feed AS previous_response_id, lag(fields) OVER feed AS previous_fields
    FROM shapes
    WINDOW feed AS (PARTITION BY base_url, endpoint ORDER BY fetched_at, response_id)
)
SELECT response_id, field_name, base_url, endpoint, previous_response_id,
    CASE WHEN list_contains(fields, field_name) THEN 'added' ELSE 'dropped' END AS drift
FROM (SELECT *, unnest(list_distinct(list_concat(fields, previous_fields))) AS field_name FROM neighbours)
WHERE list_contains(fields, field_name) <> list_contains(previous_fields, field_name)
