-- The moods with a valid score, each with its sorted, distinct tags.
SELECT subject_id, date_time, timezone('Europe/London', date_time)::DATE AS date, mood_score,
    list_sort(list_distinct(list(nullif(lower(trim(activities, ' ')), '')))) AS tags
FROM journal_moods_load LEFT JOIN journal_tags_load USING (subject_id, date_time)
WHERE mood_score BETWEEN 1 AND 5
GROUP BY subject_id, date_time, mood_score
