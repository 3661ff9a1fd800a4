-- Each driver's unbroken spells with a team.
WITH seats AS (
    SELECT DISTINCT driver_name, team_name, session_key, start
    FROM session_roster
    JOIN (SELECT session_key, min(date_start) AS start FROM dated_sessions GROUP BY ALL) USING (session_key)
    WHERE driver_number IS NOT NULL AND driver_name IS NOT NULL AND team_name IS NOT NULL AND start IS NOT NULL
), moves AS (
    SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER career AS moved
    FROM seats
    WINDOW career AS (PARTITION BY driver_name ORDER BY start, session_key, team_name)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY driver_name ORDER BY start, session_key, team_name) AS spell
    FROM moves
)
SELECT driver_name, spell, team_name, min(start) AS valid_from,
    lead(min(start)) OVER (PARTITION BY driver_name ORDER BY spell) AS valid_to, count(*) AS appearances
FROM numbered
GROUP BY driver_name, spell, team_name
