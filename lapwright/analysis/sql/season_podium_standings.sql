-- Starts, podiums and longest streak per driver and season.
WITH entries AS (
    SELECT driver_name, year, podium,
        row_number() OVER (PARTITION BY driver_name, year ORDER BY start, session_key, driver_number)
        - row_number() OVER (PARTITION BY driver_name, year, podium ORDER BY start, session_key, driver_number) AS run
    FROM podium_labels
    JOIN session_roster USING (session_key, driver_number)
    LEFT JOIN (SELECT session_key, min(year) AS year, min(date_start) AS start FROM dated_sessions GROUP BY ALL)
        USING (session_key)
    WHERE driver_name IS NOT NULL
), runs AS (
    SELECT driver_name, year, count(*) AS length, count(*) FILTER (podium = 1) AS streak
    FROM entries
    GROUP BY driver_name, year, podium, run
)
SELECT driver_name, year, sum(length)::BIGINT AS starts, sum(streak)::BIGINT AS podiums, max(streak) AS longest_streak,
    rank() OVER (PARTITION BY year ORDER BY sum(streak) DESC) AS season_rank
FROM runs
GROUP BY driver_name, year
