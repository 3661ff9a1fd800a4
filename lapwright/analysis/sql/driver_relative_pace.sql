-- Each driver's season of pace ratios.
SELECT driver_name, year, count(*) AS starts, avg(ratio) AS avg_ratio, min(ratio) AS best_ratio,
    max(ratio) AS worst_ratio
FROM race_pace
JOIN session_roster USING (session_key, driver_number)
WHERE driver_name IS NOT NULL
GROUP BY ALL
