-- A full rebuild of the driver statistics, marking the rows that have a lap in the second batch.
SELECT g.*, EXISTS (
    SELECT 1 FROM race_laps l
    WHERE received_at >= TIMESTAMPTZ '2024-08-14 12:30:00Z'
        AND l.driver_name IS NOT DISTINCT FROM g.driver_name AND l.driver_code IS NOT DISTINCT FROM g.driver_code
        AND l.team_name IS NOT DISTINCT FROM g.team_name AND l.year IS NOT DISTINCT FROM g.year
) AS refreshed
FROM gold_driver_stats g
