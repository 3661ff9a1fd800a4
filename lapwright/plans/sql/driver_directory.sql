-- The least roster row of each name.
SELECT full_name, team_name, driver_number, country_code
FROM raw_drivers
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY team_name, driver_number, country_code) = 1
