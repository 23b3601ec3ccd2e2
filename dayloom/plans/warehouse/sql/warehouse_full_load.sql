WITH declared AS (
    SELECT DISTINCT 'health_' || table_group AS table_name FROM metric_catalogue
    UNION ALL
    SELECT unnest(['workout_event', 'workout_metrics', 'journal_mood', 'journal_activity',
        'video_activity', 'spend'])
)
SELECT table_name, count(*) FILTER (side = 'staged') AS staged_rows,
    count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) FILTER (side = 'loaded') AS loaded_rows,
    count(DISTINCT subject_id) FILTER (side = 'loaded') AS subjects
FROM declared LEFT JOIN warehouse_rows USING (table_name)
GROUP BY table_name
