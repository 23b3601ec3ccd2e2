-- How many values, and how many different ones, the columns of a fully loaded warehouse hold.
-- Columns without any value are left out, as are the keys of the health tables but for sleep.
WITH cells AS (
    SELECT 'health_' || table_group AS table_name, column_name, loaded::VARCHAR AS value
    FROM health_measures WHERE loaded IS NOT NULL AND table_group <> 'sleep'
    UNION ALL SELECT 'health_sleep', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM health_sleep_nights) ON COLUMNS(*))
    UNION ALL SELECT 'journal_mood', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM journal_moods_load) ON COLUMNS(*))
    UNION ALL SELECT 'journal_activity', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM journal_tags_load) ON COLUMNS(*))
    UNION ALL SELECT 'video_activity', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM video_activity_load) ON COLUMNS(*))
    UNION ALL SELECT 'spend', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM spend_load) ON COLUMNS(*))
    UNION ALL
    SELECT unnest(CASE WHEN name IN ('subject_id', 'activity_id')
            THEN ['workout_event', 'workout_metrics']
        WHEN name IN (SELECT column_name FROM workout_measures) THEN ['workout_metrics']
        ELSE ['workout_event'] END), *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM workout_tables_load) ON COLUMNS(*))
)
SELECT table_name, column_name, count(*) AS filled_rows, count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY table_name, column_name
