-- The first readable document of each workout.
SELECT subject_id, activity_id, fetched_at, body
FROM workout_responses
WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
QUALIFY row_number() OVER (PARTITION BY subject_id, activity_id ORDER BY response_id) = 1
