WITH rates AS (
    SELECT subject_id, date, loaded AS rate FROM health_measures
    WHERE column_name = 'avg_resting_hr'
), compared AS (
    SELECT subject_id, today.date, today.rate, count(*)::INT AS history_days,
        list(other.rate ORDER BY other.rate)[(count(*) + 1) // 2] AS baseline
    FROM rates today JOIN rates other USING (subject_id)
    WHERE today.date - other.date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3
)
SELECT subject_id, date, rate AS avg_resting_hr, baseline, rate - baseline AS excess, history_days
FROM compared
WHERE history_days >= 7 AND excess >= 8
