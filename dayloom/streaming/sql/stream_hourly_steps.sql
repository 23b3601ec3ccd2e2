SELECT subject_id, date, hour, step_count, source_rank
FROM health_hourly_tables
JOIN (SELECT DISTINCT subject_id, date, source_rank FROM health_best_source
    WHERE metric = 'StepCount') USING (subject_id, date)
WHERE step_count IS NOT NULL
