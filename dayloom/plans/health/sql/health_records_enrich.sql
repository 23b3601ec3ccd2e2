SELECT record_id, subject_id, metric, source_name, created_at, started_at, ended_at, date, hour,
    original_value, coalesce(reading, 1.0) AS value
FROM typed_health_records
