WITH RECURSIVE nodes(subject_id, activity_id, path, node) AS (
    SELECT subject_id, activity_id, []::VARCHAR[], body::JSON FROM first_workout_documents
    UNION ALL
    SELECT subject_id, activity_id, list_append(path, name), node -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT subject_id, activity_id,
    lower(regexp_replace(regexp_replace(trim(array_to_string(path, '.')), '\s+', '_', 'g'),
        '([a-z])([A-Z])', '\1_\2', 'g')) AS column_name,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
    CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE kind WHEN 'number' THEN node::DOUBLE WHEN 'array' THEN json_array_length(node) END
        AS number_value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
