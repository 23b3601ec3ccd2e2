WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT channel_id, channel_title FROM video_history_log
        UNION SELECT channel_id, channel_title FROM video_likes
        UNION SELECT channel_id, channel_title FROM video_subscriptions
    ) WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL
), reached(channel_id, origin) AS (
    SELECT channel_id, channel_id FROM pairs
    UNION
    SELECT b.channel_id, origin
    FROM reached JOIN pairs a USING (channel_id) JOIN pairs b USING (channel_title)
), grouped AS (
    SELECT channel_id, min(origin) AS group_id FROM reached GROUP BY channel_id
)
SELECT DISTINCT channel_id, group_id,
    count(DISTINCT channel_id) OVER (PARTITION BY group_id) AS group_channels,
    count(DISTINCT channel_title) OVER (PARTITION BY group_id) AS group_titles
FROM grouped JOIN pairs USING (channel_id)
