SELECT m.subject_id, date_time, mood_score, n.date AS night_date, total_sleep,
    (epoch(date_time) - epoch(awake_time))::BIGINT AS seconds_awake
FROM journal_moods_load m
LEFT JOIN health_sleep_nights n
    ON n.subject_id = m.subject_id AND epoch(date_time) - epoch(awake_time) BETWEEN 0 AND 86400
QUALIFY row_number() OVER (
    PARTITION BY m.subject_id, date_time ORDER BY awake_time DESC, n.date DESC) = 1
