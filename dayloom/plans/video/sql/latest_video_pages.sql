-- The pages of each video feed's highest sync that is whole and not empty.
WITH answers AS (
    SELECT subject_id, feed, sync_no, page_no, arg_min(body, response_id) AS body,
        arg_min(fetched_at, response_id) AS fetched_at
    FROM api_pages
    WHERE feed IN ('likes', 'subs', 'channels') AND http_status = 200 AND page_no >= 1
        AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    GROUP BY 1, 2, 3, 4
), pages_read AS (
    SELECT *, body -> '$.items[*]' AS items,
        min(page_no) FILTER (page_no = 200 OR coalesce(body ->> 'nextPageToken', '') = '')
            OVER (PARTITION BY subject_id, feed, sync_no) AS last_page
    FROM answers
    QUALIFY page_no <= last_page
), good AS (
    SELECT * FROM pages_read
    WINDOW sync AS (PARTITION BY subject_id, feed, sync_no)
    QUALIFY count(*) OVER sync = last_page AND sum(len(items)) OVER sync > 0
)
SELECT * FROM good QUALIFY sync_no = max(sync_no) OVER (PARTITION BY subject_id, feed)
