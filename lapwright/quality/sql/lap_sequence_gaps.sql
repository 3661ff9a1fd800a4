-- The runs of lap numbers that each car's feed lacks.
WITH seen AS (
    SELECT DISTINCT session_key, driver_number, lap_number
    FROM raw_laps
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number >= 1
)
SELECT a.session_key, a.driver_number,
    coalesce(b.lap_number, 0) + 1 AS first_missing,
    a.lap_number - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_laps
FROM seen a
ASOF LEFT JOIN seen b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
    AND a.lap_number > b.lap_number
WHERE missing_laps > 0
