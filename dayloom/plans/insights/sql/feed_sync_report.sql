-- Each sync is walked page by page, until a page is the last or has no answer.
WITH RECURSIVE answers AS (
    SELECT subject_id, feed, sync_no, page_no, arg_min(body, response_id) AS answer
    FROM api_pages
    WHERE http_status = 200 AND json_valid(body)
        AND regexp_matches(body, if(feed = 'activities', '^\s*\[', '^\s*\{'))
    GROUP BY 1, 2, 3, 4
), pages AS (
    SELECT *,
        coalesce(json_array_length(answer, if(feed = 'activities', '$', '$.items')), 0) AS entries,
        if(feed = 'activities', entries < 50,
            page_no = 200 OR coalesce(answer ->> 'nextPageToken', '') = '') AS is_last
    FROM answers
), asked(subject_id, feed, sync_no, page_no) AS (
    SELECT DISTINCT subject_id, feed, sync_no, 1 FROM api_pages
    WHERE feed IN ('activities', 'likes', 'subs', 'channels')
    UNION ALL
    SELECT subject_id, feed, sync_no, page_no + 1
    FROM asked JOIN pages USING (subject_id, feed, sync_no, page_no)
    WHERE NOT is_last
)
SELECT subject_id, feed, sync_no,
    CASE WHEN count(answer) < count(*) THEN 'failed' WHEN sum(entries) = 0 THEN 'empty'
        ELSE 'complete' END AS status,
    max(page_no) FILTER (is_last) AS last_page,
    max(page_no) FILTER (answer IS NULL) AS missing_page
FROM asked LEFT JOIN pages USING (subject_id, feed, sync_no, page_no)
GROUP BY 1, 2, 3
