WITH health AS (
    SELECT subject_id, date, (sum(loaded) FILTER (column_name = 'step_count'))::BIGINT AS steps,
        max(loaded) FILTER (column_name = 'total_sleep') AS total_sleep,
        max(loaded) FILTER (column_name = 'avg_resting_hr') AS avg_resting_hr
    FROM health_measures
    GROUP BY 1, 2
), training AS (
    SELECT subject_id, timezone('Europe/London', start_date)::DATE AS date, count(*) AS sessions,
        sum(moving_time) AS workout_minutes
    FROM workout_tables_load
    WHERE start_date IS NOT NULL
    GROUP BY 1, 2
), moods AS (
    SELECT subject_id, date, avg(mood_score) AS mood FROM tagged_entries GROUP BY 1, 2
), spending AS (
    SELECT subject_id, date, sum(amount) AS spent FROM spend_load GROUP BY 1, 2
), viewing AS (
    SELECT subject_id, timezone('Europe/London', published_at)::DATE AS date, count(*) AS events
    FROM video_activity_load
    GROUP BY 1, 2
)
SELECT subject_id, date, steps, total_sleep, avg_resting_hr, coalesce(sessions, 0) AS workouts,
    workout_minutes, mood, spent, coalesce(events, 0) AS video_events
FROM health
FULL JOIN training USING (subject_id, date)
FULL JOIN moods USING (subject_id, date)
FULL JOIN spending USING (subject_id, date)
FULL JOIN viewing USING (subject_id, date)
WHERE coalesce(steps, total_sleep, avg_resting_hr, sessions, mood, spent, events) IS NOT NULL
