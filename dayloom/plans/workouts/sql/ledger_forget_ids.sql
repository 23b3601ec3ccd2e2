WITH edited AS (
    SELECT subject_id, activity_id
    FROM workout_responses
    WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    GROUP BY 1, 2
    HAVING count(DISTINCT body) > 1
)
SELECT subject_id, activity_id, count(*) AS occurrences, min(recorded_at) AS first_recorded_at
FROM workout_ledger ANTI JOIN edited USING (subject_id, activity_id)
GROUP BY 1, 2
