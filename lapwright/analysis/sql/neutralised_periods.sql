-- Runs of laps whose median exceeds 1.2 times the race's.
WITH counted AS (
    SELECT *, median(exact_time) OVER (PARTITION BY session_key) AS race_median
    FROM timed_laps JOIN races USING (session_key)
    WHERE lap_number IS NOT NULL
), slow AS (
    SELECT session_key, lap_number, median(exact_time)::DOUBLE / race_median::DOUBLE AS ratio
    FROM counted
    GROUP BY session_key, lap_number, race_median
    HAVING count(*) >= 3 AND median(exact_time) > 1.2 * race_median
)
SELECT session_key, min(lap_number) AS first_lap, max(lap_number) AS last_lap, max(ratio) AS peak_ratio
FROM (SELECT *, lap_number - row_number() OVER (PARTITION BY session_key ORDER BY lap_number) AS run FROM slow)
GROUP BY session_key, run
