-- The race laps that beat all earlier ones at their circuit.
WITH compared AS (
    SELECT *, min(exact_time) OVER (
        PARTITION BY circuit ORDER BY started_at, exact_time, session_key, driver_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS standing
    FROM timed_laps JOIN races USING (session_key)
    WHERE circuit IS NOT NULL AND started_at IS NOT NULL
)
SELECT circuit, row_number() OVER (PARTITION BY circuit ORDER BY started_at) AS record_number,
    session_key, driver_number, started_at,
    exact_time::DOUBLE AS lap_time_seconds, (standing - exact_time)::DOUBLE AS improvement_sec
FROM compared
WHERE standing IS NULL OR exact_time < standing
