-- The catalogued, filled records with their typed values; `reading` is null unless numeric.
WITH named AS (
    SELECT *, string_split(record_type, 'Identifier')[-1] AS metric,
        list_transform([creation_date, start_date, end_date], lambda written: CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}')
            THEN try_strptime(written, '%Y-%m-%d %H:%M:%S %z') END) AS instants,
        regexp_replace(value_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS number_text
    FROM health_records
    WHERE list_count([record_type, source_name, source_version, device, unit, creation_date,
        start_date, end_date, value_text]) >= 4
)
SELECT record_id, subject_id, landed_at, metric,
    regexp_replace(source_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS source_name,
    instants[1] AS created_at, instants[2] AS started_at, instants[3] AS ended_at,
    CASE WHEN instants[1] IS NOT NULL THEN creation_date[1:10]::DATE END AS date,
    CASE WHEN instants[2] IS NOT NULL THEN start_date[1:10]::DATE END AS start_day,
    CASE WHEN instants[2] IS NOT NULL THEN start_date[12:13]::INT END AS hour,
    value_text AS original_value,
    CASE WHEN regexp_full_match(number_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN number_text::DOUBLE END AS reading
FROM named
WHERE metric IN (SELECT metric FROM metric_catalogue)
