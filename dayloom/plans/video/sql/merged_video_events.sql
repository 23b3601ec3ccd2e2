-- The merged log, with each row's position in its source.
WITH first_likes AS (
    SELECT DISTINCT ON (subject_id, content_id) * FROM video_likes ORDER BY item_no
), last_likes AS (
    SELECT DISTINCT ON (subject_id, content_id) * FROM video_likes ORDER BY item_no DESC
), last_subscriptions AS (
    SELECT DISTINCT ON (subject_id, channel_title) * FROM video_subscriptions ORDER BY item_no DESC
), merged AS (
    SELECT log.* REPLACE (
        if(log.activity_type = 'Liked' AND f.item_no IS NOT NULL, f.content_title,
            log.content_title) AS content_title,
        l.content_desc AS content_desc, s.channel_desc AS channel_desc,
        s.channel_thumbnail AS channel_thumbnail)
    FROM video_history_log log
    LEFT JOIN first_likes f ON f.subject_id = log.subject_id AND f.content_id = log.content_id
    LEFT JOIN last_likes l ON l.subject_id = log.subject_id AND l.content_id = log.content_id
    LEFT JOIN last_subscriptions s
        ON s.subject_id = log.subject_id AND s.channel_title = log.channel_title
    UNION ALL BY NAME
    SELECT * FROM video_likes ANTI JOIN video_history_log USING (subject_id, published_at)
    UNION ALL BY NAME
    SELECT * FROM video_subscriptions
    ANTI JOIN video_history_log USING (subject_id, published_at)
    ANTI JOIN video_likes USING (subject_id, published_at)
)
SELECT subject_id,
    activity_type || strftime(timezone('UTC', published_at), '%Y-%m-%dT%H:%M:%SZ')
        || concat(content_id, channel_id) AS id,
    * EXCLUDE (subject_id)
FROM merged
