-- Stops one to three laps before that of the car ahead, and their outcome.
WITH starts AS (
    SELECT session_key, driver_number, lap_number, min(started_at) AS began
    FROM raw_laps JOIN races USING (session_key)
    WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
), rivals AS (
    SELECT *, lag(driver_number) OVER (PARTITION BY session_key, lap_number ORDER BY began,
        driver_number) AS rival_number
    FROM starts
), attempts AS (
    SELECT session_key, driver_number, lap_number AS stop_lap, rival_number, (
        SELECT min(p.lap_number) FROM stop_laps p
        WHERE p.session_key = r.session_key AND p.driver_number = r.rival_number AND p.lap_number >= r.lap_number
    ) AS rival_stop_lap
    FROM rivals r SEMI JOIN stop_laps USING (session_key, driver_number, lap_number)
)
SELECT a.*, own.began < rival.began AS succeeded
FROM attempts a
LEFT JOIN starts own
    ON own.session_key = a.session_key AND own.driver_number = a.driver_number AND own.lap_number = rival_stop_lap + 2
LEFT JOIN starts rival
    ON rival.session_key = a.session_key AND rival.driver_number = rival_number
        AND rival.lap_number = rival_stop_lap + 2
WHERE rival_stop_lap - stop_lap BETWEEN 1 AND 3
