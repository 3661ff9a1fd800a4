-- The stream ends with the rows of a refresh.
SELECT * FROM silver_laps
