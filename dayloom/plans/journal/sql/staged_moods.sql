SELECT *, date_time IS NOT NULL AND mood_score IS NOT NULL AND mood_category IS NOT NULL AS accepted
FROM journal_clean
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY subject_id, date_time)
