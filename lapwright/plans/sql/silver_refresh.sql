-- Rows read, joined and kept for each silver table.
SELECT 'silver_sessions' AS table_name, (SELECT count(*) FROM raw_sessions) AS rows_read,
    count(*) AS rows_joined, count(*) AS rows_written
FROM silver_sessions
UNION ALL
SELECT 'silver_laps', (SELECT count(*) FROM raw_laps), count(*), (SELECT count(*) FROM silver_laps)
FROM raw_laps LEFT JOIN silver_sessions USING (session_key)
