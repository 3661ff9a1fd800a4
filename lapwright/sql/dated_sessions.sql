-- Sessions with instants for dates. Text without an offset is in UTC.
SELECT * REPLACE (
    TRY_CAST(regexp_replace(date_start, '([T ][0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS date_start,
    TRY_CAST(regexp_replace(date_end, '([T ][0-9:.]+)$', '\1Z') AS TIMESTAMPTZ) AS date_end
)
FROM raw_sessions
