-- The first documents that have a numeric id and at least 20 leaves.
SELECT *
FROM first_workout_documents
SEMI JOIN (
    SELECT subject_id, activity_id FROM workout_json_flatten GROUP BY 1, 2 HAVING count(*) >= 20
) USING (subject_id, activity_id)
WHERE regexp_full_match(activity_id, '\d{1,18}')
