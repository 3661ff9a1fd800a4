-- The newest fetched version of each lap, or else the stored one.
WITH fetched AS (
    SELECT session_key, driver_number, lap_number,
        duration_sector_1, duration_sector_2, duration_sector_3, lap_duration, is_pit_out_lap
    FROM lap_records
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number, lap_number ORDER BY fetched_at DESC, response_id DESC,
            record_index DESC
    ) = 1
), stored AS (
    SELECT * EXCLUDE (started_at, trap_speed, received_at) FROM current_laps
), changed AS (
    SELECT * FROM fetched EXCEPT SELECT * FROM stored
)
SELECT *, 'unchanged' AS merge_action FROM stored ANTI JOIN changed USING (session_key, driver_number, lap_number)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (session_key, driver_number, lap_number)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (session_key, driver_number, lap_number)
