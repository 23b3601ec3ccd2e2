WITH bests AS (
    SELECT subject_id, activity_id, measure, sport_type, start_date, value
    FROM dated_workouts UNPIVOT (value FOR measure IN (distance, moving_time, average_speed))
    WHERE sport_type IS NOT NULL AND value > 0
    QUALIFY value > coalesce(max(value) OVER (
        PARTITION BY subject_id, sport_type, measure ORDER BY start_date, activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT *, lag(value) OVER contest AS previous_best,
    lag(activity_id) OVER contest AS previous_activity_id
FROM bests
WINDOW contest AS (PARTITION BY subject_id, sport_type, measure ORDER BY value)
