-- Each endpoint's fields with their type and fill counts.
WITH fields AS (
    SELECT endpoint, field_name, replace(nullif(json_type(record, '$."' || field_name || '"'), 'NULL'), 'UBIG',
        'BIG') AS kind
    FROM (SELECT endpoint, record, unnest(json_keys(record)) AS field_name FROM response_records)
)
SELECT endpoint, field_name,
    CASE
        WHEN bool_and(kind = 'BIGINT') THEN 'long'
        WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'object'
        ELSE 'string'
    END AS field_type,
    count(kind) AS filled,
    any_value(total) - count(kind) AS missing
FROM fields
JOIN (SELECT endpoint, count(*) AS total FROM response_records GROUP BY endpoint) USING (endpoint)
GROUP BY endpoint, field_name
