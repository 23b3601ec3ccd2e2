SELECT metric, count(*) AS records, count(DISTINCT subject_id) AS subjects,
    min(date) AS first_date, max(date) AS last_date
FROM typed_health_records
GROUP BY metric
