SELECT w.subject_id, activity_id, count(value) AS samples,
    count(*) FILTER (value >= 150) AS hard_samples, avg(value) AS sample_mean,
    max(value) AS sample_max, average_heartrate
FROM dated_workouts w
LEFT JOIN trusted_health_records r
    ON r.subject_id = w.subject_id AND metric = 'HeartRate' AND value BETWEEN 30 AND 250
    AND epoch(started_at) >= opens AND epoch(started_at) < closes
WHERE closes > opens
GROUP BY w.subject_id, activity_id, average_heartrate
