WITH feeds AS (
    SELECT DISTINCT subject_id, feed, (SELECT max(fetched_at) FROM api_pages) AS now
    FROM api_pages
    WHERE feed IN ('likes', 'subs', 'channels')
), copies AS (
    SELECT subject_id, feed, sync_no, max(fetched_at) AS snapshot_ts
    FROM latest_video_pages
    GROUP BY 1, 2, 3
), sizes AS (
    SELECT subject_id, feed, count(*) AS items FROM video_feed_items GROUP BY 1, 2
)
SELECT subject_id, feed, sync_no, snapshot_ts,
    (epoch_us(now) - epoch_us(snapshot_ts)) // 1000000 AS age_seconds,
    coalesce(age_seconds < 48 * 3600, false) AS fresh,
    if(fresh, coalesce(items, 0), 0) AS served_items
FROM feeds LEFT JOIN copies USING (subject_id, feed) LEFT JOIN sizes USING (subject_id, feed)
