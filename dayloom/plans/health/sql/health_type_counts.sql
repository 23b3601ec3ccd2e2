SELECT record_type, string_split(record_type, 'Identifier')[-1] AS metric,
    metric IN (SELECT c.metric FROM metric_catalogue c) AS catalogued,
    count(*) AS records, count(DISTINCT subject_id) AS subjects,
    count(DISTINCT regexp_replace(source_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS sources
FROM health_records
WHERE record_type IS NOT NULL
GROUP BY record_type
