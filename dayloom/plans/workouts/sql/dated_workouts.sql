-- The workouts with a start: their London day, and when they ran in epoch seconds.
SELECT clean.*, timezone('Europe/London', start_date)::DATE AS date, epoch(start_date) AS opens,
    opens + try_cast(body ->> 'elapsed_time' AS DOUBLE) AS closes
FROM workout_clean clean
JOIN full_workout_documents document
    ON document.subject_id = clean.subject_id AND document.activity_id = clean.activity_id::VARCHAR
WHERE start_date IS NOT NULL
