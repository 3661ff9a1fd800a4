-- Each run of wet instants, grouped by the dry instant that follows it.
WITH instants AS (
    SELECT session_key, measured_at, bool_or(rainfall = 1) AS wet
    FROM raw_weather
    WHERE session_key IS NOT NULL AND measured_at IS NOT NULL AND rainfall IS NOT NULL
    GROUP BY ALL
), ahead AS (
    SELECT *, min(measured_at) FILTER (NOT wet) OVER (PARTITION BY session_key ORDER BY measured_at DESC) AS dry_at
    FROM instants
)
SELECT session_key, min(measured_at) AS first_wet_at, max(measured_at) AS last_wet_at, count(*) AS wet_readings, dry_at
FROM ahead
WHERE wet
GROUP BY session_key, dry_at
