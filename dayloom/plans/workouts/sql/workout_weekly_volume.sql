WITH weeks AS (
    SELECT subject_id, coalesce(sport_type, '(none)') AS sport_type,
        date_trunc('week', date)::DATE AS week_start, count(*) AS workouts,
        sum(coalesce(distance, 0)::DECIMAL(18, 2)) AS distance,
        sum(coalesce(moving_time, 0)::DECIMAL(18, 2)) AS moving_time
    FROM dated_workouts
    GROUP BY 1, 2, 3
)
SELECT *,
    distance - if(lag(week_start) OVER sport = week_start - 7, lag(distance) OVER sport, 0)
        AS distance_change,
    sum(distance) OVER sport AS distance_to_date
FROM weeks
WINDOW sport AS (PARTITION BY subject_id, sport_type ORDER BY week_start)
