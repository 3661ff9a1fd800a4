-- Each race's rows in the four detail feeds.
SELECT *, least(roster_rows, lap_rows, pit_rows, weather_rows) > 0 AS is_complete
FROM (
    SELECT session_key, year,
        (SELECT count(*) FROM raw_drivers f WHERE f.session_key = r.session_key) AS roster_rows,
        (SELECT count(*) FROM raw_laps f WHERE f.session_key = r.session_key) AS lap_rows,
        (SELECT count(*) FROM raw_pit_stops f WHERE f.session_key = r.session_key) AS pit_rows,
        (SELECT count(*) FROM raw_weather f WHERE f.session_key = r.session_key) AS weather_rows
    FROM races r
)
