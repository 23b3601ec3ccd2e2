-- One row per staged row of each table, and per loaded row.
WITH health AS (
    SELECT DISTINCT 'health_' || table_group AS table_name, subject_id, date, hour
    FROM health_measures
    WHERE column_name IS NOT NULL
), whole AS (
    SELECT table_name, subject_id FROM health
    UNION ALL SELECT unnest(['workout_event', 'workout_metrics']), subject_id FROM workout_clean
)
SELECT table_name, subject_id, unnest(['staged', 'loaded']) AS side, true AS accepted FROM whole
UNION ALL SELECT 'journal_mood', subject_id, 'staged', accepted FROM staged_moods
UNION ALL SELECT 'journal_mood', subject_id, 'loaded', true FROM journal_moods_load
UNION ALL SELECT 'journal_activity', subject_id, 'staged', accepted FROM staged_tags
UNION ALL SELECT 'journal_activity', subject_id, 'loaded', true FROM journal_tags_load
UNION ALL SELECT 'video_activity', subject_id, 'staged', id IS NOT NULL FROM merged_video_events
UNION ALL SELECT 'video_activity', subject_id, 'loaded', true FROM standing_video_events
UNION ALL SELECT 'spend', subject_id, 'staged', true FROM accepted_spend_lines
UNION ALL SELECT 'spend', subject_id, 'staged', false FROM spend_rejects
UNION ALL SELECT 'spend', subject_id, 'loaded', true FROM spend_load
