SELECT subject_id, date, count(*) AS entries, avg(mood_score) AS mean_score,
    min(mood_score) AS min_score, max(mood_score) AS max_score,
    arg_max(mood_score, date_time) AS last_score
FROM tagged_entries
GROUP BY subject_id, date
