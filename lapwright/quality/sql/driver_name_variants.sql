-- The spellings of names that have several, with the most used one.
SELECT full_name, first(full_name) OVER (PARTITION BY folded ORDER BY roster_rows DESC, full_name) AS usual_name,
    roster_rows
FROM (
    SELECT full_name, count(*) AS roster_rows,
        trim(regexp_replace(lower(nfc_normalize(full_name)), '[[:space:]]+', ' ', 'g'), ' ') AS folded
    FROM raw_drivers
    GROUP BY full_name
)
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
