-- Every loaded value that is not its staged value, and why; `row_key` tells a table's rows apart.
WITH texts(table_name, subject_id, row_key, cell) AS (
    SELECT 'health_sleep', subject_id, date || '/-1', ('source_name', source_name, 50)
    FROM sleep_seconds
    UNION ALL
    SELECT 'workout_event', subject_id, activity_id::VARCHAR, unnest([
        ('external_id', external_id, 100), ('device_name', device_name, 50),
        ('activity_name', activity_name, 50), ('sport_type', sport_type, 50),
        ('gear_name', gear_name, 50), ('private_note', private_note, 100)])
    FROM workout_clean
    UNION ALL
    SELECT 'journal_mood', subject_id, entry_id::VARCHAR, ('mood_category', mood_category, 20)
    FROM staged_moods WHERE accepted
    UNION ALL
    SELECT 'journal_activity', subject_id, id::VARCHAR, ('activities', activities, 50)
    FROM staged_tags WHERE accepted
    UNION ALL
    SELECT 'video_activity', subject_id, id, unnest([
        ('content_id', content_id, 20), ('channel_id', channel_id, 30),
        ('channel_title', channel_title, 60), ('content_url', content_url, 255),
        ('channel_url', channel_url, 255), ('content_thumbnail', content_thumbnail, 255),
        ('channel_thumbnail', channel_thumbnail, 255)])
    FROM standing_video_events
    UNION ALL
    SELECT 'spend', subject_id, row_id::VARCHAR, unnest([('category_a', category_a, 50),
        ('category_b', category_b, 50), ('outlet', outlet, 50), ('period', period, 8)])
    FROM accepted_spend_lines WHERE stands
)
SELECT table_name, subject_id, row_key, cell[1] AS column_name, 'cut' AS kind
FROM texts WHERE length(cell[2]) > cell[3]
UNION ALL
SELECT 'health_' || table_group, subject_id, date || '/' || hour, column_name,
    if(clamped, 'clamped', 'rounded')
FROM health_measures WHERE staged <> loaded AND column_name IS NOT NULL
UNION ALL
SELECT 'workout_metrics', subject_id, activity_id::VARCHAR, column_name,
    if(clamped, 'clamped', 'rounded')
FROM workout_measures WHERE staged <> loaded
UNION ALL
SELECT 'journal_mood', subject_id, entry_id::VARCHAR, 'mood_score', 'clamped'
FROM staged_moods WHERE accepted AND mood_score > 255
UNION ALL
SELECT 'spend', subject_id, row_id::VARCHAR, 'amount', 'clamped'
FROM accepted_spend_lines WHERE stands AND abs(rounded_amount) > 99999.99
