-- Every attempt with its verdict, its records, and whether it is the request's latest.
SELECT *,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status = 404 THEN 'missing'
        WHEN status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_records'
        WHEN json_array_length(document) = 0 THEN 'empty'
        WHEN list_distinct(json_type(document, '$[*]')) <> ['OBJECT'] THEN 'not_records'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN json_extract(document, '$[*]')
        WHEN verdict IN ('empty', 'missing') THEN [] END AS items,
    len(items) AS records,
    row_number() OVER (PARTITION BY base_url, endpoint, params ORDER BY fetched_at DESC,
        response_id DESC) = 1 AS is_last
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
