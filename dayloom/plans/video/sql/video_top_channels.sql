WITH channels AS (
    SELECT subject_id, channel_id,
        any_value(channel_title ORDER BY published_at DESC, channel_title) AS channel_title,
        count(*) FILTER (activity_type = 'Liked') AS likes,
        count(*) FILTER (activity_type = 'Disliked') AS dislikes,
        bool_or(activity_type = 'Subscribed') AS subscribed
    FROM video_activity_load
    WHERE channel_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT subject_id,
    (row_number() OVER (PARTITION BY subject_id ORDER BY likes DESC, dislikes, channel_id))::INT
        AS channel_rank,
    * EXCLUDE (subject_id)
FROM channels
WHERE likes > 0
QUALIFY channel_rank <= 10
