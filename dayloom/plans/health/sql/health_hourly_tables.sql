SELECT * REPLACE (step_count::INT AS step_count, low_hr_event::INT AS low_hr_event)
FROM (SELECT subject_id, date, hour, column_name, loaded FROM health_measures WHERE hour >= 0)
PIVOT (max(loaded) FOR column_name IN
    ('step_count', 'low_hr_event', 'avg_hr', 'avg_blood_glucose_mmol'))
