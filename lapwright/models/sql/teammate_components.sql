-- Everyone whom a driver can reach through teammates.
WITH RECURSIVE seats AS (
    SELECT * FROM session_roster WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND driver_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.driver_name AS reached, b.driver_name AS teammate FROM seats a
        JOIN seats b USING (session_key, team_name)
), reach AS (
    SELECT DISTINCT driver_name, driver_name AS reached FROM seats
    UNION
    SELECT driver_name, teammate FROM reach JOIN links USING (reached)
)
SELECT driver_name, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY driver_name
