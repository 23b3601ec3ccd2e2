SELECT clean.subject_id, clean.activity_id, activity_name, sport_type, start_date, distance,
    moving_time, private_note
FROM workout_clean clean
ANTI JOIN workout_ledger seen
    ON seen.subject_id = clean.subject_id AND seen.activity_id = clean.activity_id::VARCHAR
