-- Median race lap per circuit and season, against the season before.
WITH seasons AS (
    SELECT circuit, year, count(DISTINCT session_key) AS races, count(*) AS laps,
        round(median(lap_time_seconds), 4) AS median_lap_sec
    FROM timed_laps JOIN races USING (session_key)
    WHERE circuit IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, round(a.median_lap_sec - b.median_lap_sec, 4) AS change_sec
FROM seasons a
LEFT JOIN seasons b ON a.circuit = b.circuit AND a.year - 1 = b.year
