WITH used AS (
    SELECT * FROM (SELECT DISTINCT * FROM workout_responses)
    QUALIFY count(*) FILTER (http_status NOT IN (401, 429)) OVER (
        PARTITION BY subject_id, activity_id ORDER BY response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), called AS (
    SELECT subject_id, activity_id, count(response_id)::INT AS calls,
        last(http_status ORDER BY response_id) AS last_status,
        (900 * count(*) FILTER (http_status = 429))::INT AS wait_seconds,
        last(body ORDER BY response_id) AS last_body
    FROM workout_list_ids
    ANTI JOIN workout_ledger USING (subject_id, activity_id)
    LEFT JOIN used USING (subject_id, activity_id)
    GROUP BY 1, 2
)
SELECT subject_id, activity_id,
    CASE WHEN last_status = 200 AND json_valid(last_body) AND regexp_matches(last_body, '^\s*\{')
            THEN 'fetched'
        WHEN last_status = 200 THEN 'unreadable'
        WHEN last_status = 404 THEN 'missing'
        WHEN last_status NOT IN (401, 429) THEN 'failed'
        ELSE 'unanswered' END AS outcome,
    calls, last_status, wait_seconds, if(outcome = 'fetched', last_body, NULL) AS body
FROM called
