SELECT subject_id, date, sum(loaded)::BIGINT AS steps
FROM health_measures
WHERE column_name = 'step_count'
GROUP BY subject_id, date
