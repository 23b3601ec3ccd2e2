-- The numbered items with at least five leaves.
WITH items AS (
    SELECT subject_id, feed, sync_no, item,
        (row_number() OVER (PARTITION BY subject_id, feed ORDER BY page_no, place))::INT AS item_no
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS place
        FROM latest_video_pages)
)
SELECT subject_id, feed, item_no, sync_no, item, item -> 'snippet' AS snippet,
    snippet ->> 'publishedAt' AS published_text, snippet ->> 'title' AS title,
    regexp_replace(replace(replace(snippet ->> 'description', 'http://', 'http[://]'),
        'https://', 'https[://]'), '^=', chr(39) || '=') AS description,
    list_filter(json_extract_string(snippet -> 'thumbnails', ['$.maxres.url', '$.standard.url',
        '$.high.url', '$.medium.url', '$.default.url']), lambda url: url <> '')[1] AS thumbnail
FROM items
WHERE len(regexp_extract_all(
    regexp_replace(json_structure(item), '\[.*?\]', '"ARRAY"', 'g'),
    ':"(VARCHAR|U?BIGINT|DOUBLE|BOOLEAN|ARRAY)"')) >= 5
