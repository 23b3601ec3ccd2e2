WITH marked AS (
    SELECT *, contains(url, 'video.example/channel') AS to_channel,
        CASE WHEN trimmed <> '' AND trimmed NOT LIKE 'http%' THEN trimmed END AS title
    FROM history_tokens
)
SELECT history_id, cell_no, subject_id,
    regexp_extract(string_agg(piece, '' ORDER BY place),
        '^[\s\pZ]*(Liked|Disliked|Subscribed|Voted|Saved)', 1) AS activity_type,
    nullif(last(trimmed ORDER BY place), '') AS published_text,
    last(title ORDER BY place) FILTER (NOT to_channel) AS content_title,
    last(url ORDER BY place) FILTER (NOT to_channel) AS content_url,
    last(title ORDER BY place) FILTER (to_channel) AS channel_title,
    last(url ORDER BY place) FILTER (to_channel) AS channel_url
FROM marked
GROUP BY history_id, cell_no, subject_id
HAVING activity_type <> ''
