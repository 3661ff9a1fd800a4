-- The exact numbers of different drivers that the sketches estimate.
SELECT grouping(year, circuit)::INT AS rolled_up, year, circuit,
    count(*) AS roster_rows, count(DISTINCT full_name) AS drivers
FROM raw_drivers
JOIN races USING (session_key)
WHERE full_name IS NOT NULL
GROUP BY ROLLUP (year, circuit)
HAVING count(*) > 0
