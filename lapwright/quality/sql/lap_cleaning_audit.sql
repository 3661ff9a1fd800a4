-- What cleaning does to each session's laps.
SELECT session_key,
    count(*) AS laps_seen,
    count(*) FILTER (lap_duration > 0) AS kept_as_is,
    count(*) FILTER (lap_duration IS NULL AND sectors > 0) AS repaired,
    count(*) FILTER (lap_duration IS NULL AND sectors IS NULL) AS no_time,
    laps_seen - kept_as_is - repaired - no_time AS not_positive,
    count(*) FILTER (lap_duration > 0 AND round(lap_duration, 3) <> round(sectors, 3)) AS sector_mismatches
FROM (SELECT *, duration_sector_1 + duration_sector_2 + duration_sector_3 AS sectors FROM raw_laps)
GROUP BY session_key
