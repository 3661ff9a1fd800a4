-- Two cars of one team in one race, and the first one's median lap less the second's.
WITH cars AS (
    SELECT session_key, year, team_name, driver_name, round(car_median, 4)::DECIMAL(18, 4) AS pace
    FROM race_pace JOIN session_roster USING (session_key, driver_number)
)
SELECT a.year, team_name, a.driver_name AS driver_a, b.driver_name AS driver_b, a.pace - b.pace AS gap
FROM cars a
JOIN cars b USING (session_key, team_name)
WHERE a.driver_name < b.driver_name
