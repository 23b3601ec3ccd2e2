WITH answers AS (
    SELECT subject_id, sync_no, page_no, arg_min(body, response_id) AS body
    FROM api_pages
    WHERE feed = 'activities' AND http_status = 200 AND page_no >= 1
        AND json_valid(body) AND regexp_matches(body, '^\s*\[')
    GROUP BY 1, 2, 3
), pages_read AS (
    SELECT *, min(page_no) FILTER (json_array_length(body) < 50)
        OVER (PARTITION BY subject_id, sync_no) AS last_page
    FROM answers
    QUALIFY page_no <= last_page
), whole AS (
    SELECT * FROM pages_read QUALIFY count(*) OVER (PARTITION BY subject_id, sync_no) = last_page
), latest AS (
    SELECT * FROM whole QUALIFY sync_no = max(sync_no) OVER (PARTITION BY subject_id)
)
SELECT subject_id, activity_id, sync_no, min(page_no) AS first_page
FROM (SELECT *, unnest(body ->> '$[*].id') AS activity_id FROM latest)
WHERE activity_id IS NOT NULL
GROUP BY 1, 2, 3
