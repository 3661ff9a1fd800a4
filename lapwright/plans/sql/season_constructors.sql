-- The teams of 2024 by mean stop time.
SELECT row_number() OVER (ORDER BY avg_pit_duration_sec NULLS FIRST, team_name) AS position, *
FROM gold_constructor_performance
WHERE year = 2024
