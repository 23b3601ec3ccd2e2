WITH met AS (
    SELECT *, date - (row_number() OVER (PARTITION BY subject_id ORDER BY date))::INT AS streak
    FROM daily_steps
    WHERE steps >= 10000
)
SELECT subject_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days,
    sum(steps)::BIGINT AS steps,
    (row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, min(date)))::INT
        AS streak_rank
FROM met
GROUP BY subject_id, streak
