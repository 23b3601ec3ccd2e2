SELECT history_id, cell_no, subject_id, 'HTML' AS source, activity_type, instant AS published_at,
    nullif(regexp_extract(content_url, '(v=|list=|/post/)([^&]*)', 2), '') AS content_id,
    content_title, NULL::VARCHAR AS content_desc, content_url,
    'https://img.video.example/vi/' || content_id || '/maxresdefault.jpg' AS content_thumbnail,
    nullif(string_split(string_split(channel_url, 'channel/')[2], '&')[1], '') AS channel_id,
    channel_title, NULL::VARCHAR AS channel_desc, channel_url, NULL::VARCHAR AS channel_thumbnail
FROM video_history_extract LEFT JOIN time_text_parse ON time_text = published_text
