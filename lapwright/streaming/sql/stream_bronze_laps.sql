-- Every lap record of every usable attempt.
SELECT * EXCLUDE (base_url, endpoint, params, fetched_at, is_last) FROM lap_records
