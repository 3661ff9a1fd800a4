-- Late and overtaken lap rows per day of receipt.
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS received_day,
    count(*) AS lap_rows,
    count(*) FILTER (delay > 600) AS late_rows,
    max(delay) AS max_delay_sec,
    count(*) FILTER (overtaken) AS out_of_order_rows
FROM (
    SELECT received_at, (epoch_us(received_at) - epoch_us(started_at)) / 1e6 AS delay, EXISTS (
        SELECT 1 FROM raw_laps b
        WHERE b.session_key = a.session_key AND b.driver_number = a.driver_number
            AND b.started_at > a.started_at AND b.received_at < a.received_at
    ) AS overtaken
    FROM raw_laps a
)
GROUP BY ALL
