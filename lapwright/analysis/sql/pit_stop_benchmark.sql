-- Crews ranked by their median excess over each race's median stop.
WITH compared AS (
    SELECT *, pit_duration - median(pit_duration) OVER (PARTITION BY session_key) AS excess
    FROM raw_pit_stops JOIN races USING (session_key)
    WHERE pit_duration > 0
)
SELECT team_name, year, count(*) AS stops,
    round(median(pit_duration), 5) AS median_sec,
    round(quantile_cont(pit_duration, 0.9), 5) AS p90_sec,
    round(median(excess), 5) AS median_excess_sec,
    rank() OVER (PARTITION BY year ORDER BY round(median(excess), 5)) AS crew_rank
FROM compared
JOIN session_roster USING (session_key, driver_number)
WHERE team_name IS NOT NULL
GROUP BY team_name, year
