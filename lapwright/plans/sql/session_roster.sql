-- The least roster row of each session and car.
SELECT session_key, driver_number, full_name AS driver_name, name_acronym AS driver_code,
    team_name, team_colour, country_code AS driver_country_code
FROM raw_drivers
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number ORDER BY full_name, name_acronym, team_name, team_colour, country_code
) = 1
