-- Correlation and slope of race pace on each condition, around the circuit means.
WITH conditions AS (
    SELECT session_key, measure, avg(value) AS x
    FROM raw_weather UNPIVOT (value FOR measure IN (air_temperature, track_temperature, humidity, wind_speed))
    GROUP BY ALL
), centred AS (
    SELECT measure, round(x - avg(x) OVER place, 11) AS dx, round(y - avg(y) OVER place, 11) AS dy
    FROM conditions
    JOIN (SELECT session_key, median(lap_time_seconds) AS y FROM timed_laps GROUP BY ALL) USING (session_key)
    JOIN races USING (session_key)
    WHERE circuit IS NOT NULL
    WINDOW place AS (PARTITION BY measure, circuit)
    QUALIFY count(*) OVER place >= 2
)
SELECT measure, count(dx) AS races,
    CASE WHEN var_pop(dx) > 0 AND var_pop(dy) > 0 THEN corr(dy, dx) END AS correlation,
    CASE WHEN var_pop(dx) > 0 AND var_pop(dy) > 0 THEN regr_slope(dy, dx) END AS slope
FROM (SELECT unnest(['air_temperature', 'track_temperature', 'humidity', 'wind_speed']) AS measure)
LEFT JOIN centred USING (measure)
GROUP BY measure
