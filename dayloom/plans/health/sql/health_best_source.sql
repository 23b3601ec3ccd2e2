SELECT record_id, subject_id, metric, date, hour, source_name, source_rank, value
FROM trusted_health_records
