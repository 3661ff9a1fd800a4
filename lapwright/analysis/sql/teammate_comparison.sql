-- The season's score between teammates.
SELECT year, team_name, driver_a, driver_b, count(*) AS duels,
    count(*) FILTER (gap < 0) AS wins_a, count(*) FILTER (gap > 0) AS wins_b, sum(gap)::DOUBLE AS total_gap_sec
FROM teammate_duels
GROUP BY ALL
