SELECT table_name, if(held_up, 0, loaded_rows) AS rows_after_stop,
    loaded_rows AS rows_after_restart, if(held_up, 2, 1) AS loaded_in_run
FROM (SELECT *, table_name IN ('workout_metrics', 'video_activity') AS held_up
    FROM warehouse_full_load)
