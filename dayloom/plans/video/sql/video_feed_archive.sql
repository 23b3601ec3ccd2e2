WITH RECURSIVE nodes(subject_id, feed, item_no, path, node) AS (
    SELECT subject_id, feed, item_no, []::VARCHAR[], item::JSON FROM video_feed_items
    UNION ALL
    SELECT subject_id, feed, item_no, list_append(path, name), node -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT subject_id, feed, item_no,
    lower(regexp_replace(regexp_replace(trim(array_to_string(path, '.')), '\s+', '_', 'g'),
        '([a-z])([A-Z])', '\1_\2', 'g')) AS column_name,
    sync_no,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
    CASE WHEN column_name = 'snippet.description' AND kind = 'string' THEN description
        WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE kind WHEN 'number' THEN node::DOUBLE WHEN 'array' THEN json_array_length(node) END
        AS number_value
FROM nodes JOIN video_feed_items USING (subject_id, feed, item_no)
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
