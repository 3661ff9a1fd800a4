-- Race laps per circuit and second, with the cumulative share.
SELECT *, sum(laps) OVER (PARTITION BY circuit ORDER BY bin_sec)
    / sum(laps) OVER (PARTITION BY circuit) AS cumulative_share
FROM (
    SELECT circuit, floor(exact_time)::BIGINT AS bin_sec, count(*) AS laps
    FROM timed_laps JOIN races USING (session_key)
    GROUP BY ALL
)
