-- Laps more than six median absolute deviations from the field's time on that lap.
WITH centred AS (
    SELECT *, median(exact_time) OVER field AS middle, count(*) OVER field AS cars
    FROM kept_laps
    WINDOW field AS (PARTITION BY session_key, lap_number)
), spread AS (
    SELECT *, median(abs(exact_time - middle)) OVER (PARTITION BY session_key, lap_number) AS mad FROM centred
)
SELECT session_key, driver_number, lap_number, exact_time::DOUBLE AS lap_time_seconds,
    middle::DOUBLE AS field_median, mad::DOUBLE AS field_mad, (exact_time - middle)::DOUBLE / mad::DOUBLE AS score
FROM spread
WHERE cars >= 5 AND mad > 0 AND abs(exact_time - middle) > 6 * mad
