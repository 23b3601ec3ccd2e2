SELECT subject_id, item_no, 'API' AS source, 'Liked' AS activity_type, instant AS published_at,
    nullif(snippet ->> '$.resourceId.videoId', '') AS content_id,
    nullif(title, '') AS content_title, nullif(description, '') AS content_desc,
    'https://www.video.example/watch?v=' || content_id AS content_url,
    thumbnail AS content_thumbnail,
    nullif(snippet ->> 'videoOwnerChannelId', '') AS channel_id,
    nullif(snippet ->> 'videoOwnerChannelTitle', '') AS channel_title,
    'https://www.video.example/channel/' || channel_id AS channel_url
FROM video_feed_items LEFT JOIN time_text_parse ON time_text = published_text
WHERE feed = 'likes'
