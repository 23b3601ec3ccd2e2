SELECT * REPLACE (content_id[1:20] AS content_id, channel_id[1:30] AS channel_id,
    channel_title[1:60] AS channel_title, content_url[1:255] AS content_url,
    channel_url[1:255] AS channel_url, content_thumbnail[1:255] AS content_thumbnail,
    channel_thumbnail[1:255] AS channel_thumbnail)
FROM standing_video_events
