SELECT subject_id, item_no, 'API' AS source, 'Subscribed' AS activity_type, instant AS published_at,
    nullif(snippet ->> '$.resourceId.channelId', '') AS channel_id,
    nullif(title, '') AS channel_title, nullif(description, '') AS channel_desc,
    'https://www.video.example/channel/' || channel_id AS channel_url,
    thumbnail AS channel_thumbnail
FROM video_feed_items LEFT JOIN time_text_parse ON time_text = published_text
WHERE feed = 'subs'
