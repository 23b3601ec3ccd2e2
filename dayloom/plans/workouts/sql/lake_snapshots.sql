SELECT subject_id, activity_id,
    max(fetched_at) OVER (PARTITION BY strftime(timezone('UTC', fetched_at), '%Y-%m'))
        AS snapshot_ts,
    nullif(body ->> 'name', '') AS name, nullif(body ->> 'sport_type', '') AS sport_type,
    nullif(body ->> 'start_date', '') AS start_date,
    try_cast(body ->> 'distance' AS DOUBLE) AS distance
FROM full_workout_documents
