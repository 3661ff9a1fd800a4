-- Race weekends, stamped with the season that was asked for.
SELECT TRY_CAST(record ->> 'meeting_key' AS BIGINT) AS meeting_key,
    record ->> 'meeting_name' AS meeting_name,
    TRY_CAST(split_part(params, '=', 2) AS BIGINT) AS year
FROM needed_records
WHERE endpoint = 'meetings'
