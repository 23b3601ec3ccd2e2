SELECT subject_id, date_time, least(mood_score, 255) AS mood_score,
    mood_category[1:20] AS mood_category, note_title, note
FROM staged_moods
WHERE accepted
