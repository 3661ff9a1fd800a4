-- Neighbouring readings more than five minutes apart.
SELECT session_key, lag(measured_at) OVER (PARTITION BY session_key ORDER BY measured_at) AS silent_from,
    measured_at AS resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silence_sec
FROM raw_weather
WHERE session_key IS NOT NULL AND measured_at IS NOT NULL
QUALIFY silence_sec > 300
