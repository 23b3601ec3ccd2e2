WITH fractions AS (
    SELECT subject_id, activity_id, name,
        (try_cast(body ->> name AS DECIMAL(24, 9)) * 1000000000)::HUGEINT AS above,
        if(name LIKE '%time', 60, 1) * 10000000::HUGEINT AS below,
        abs(above) // below AS cents, 2 * (abs(above) % below) AS rest
    FROM (
        SELECT *, unnest(['distance', 'moving_time', 'elapsed_time', 'average_speed', 'max_speed',
            'elev_high', 'elev_low', 'average_cadence', 'average_heartrate', 'max_heartrate',
            'calories', 'suffer_score']) AS name
        FROM full_workout_documents
    )
), measures AS (
    SELECT * FROM (
        SELECT subject_id, activity_id, name,
            sign(above) * (cents + (rest > below OR rest = below AND cents % 2 = 1)::INT) / 100
                AS value
        FROM fractions
    ) PIVOT (max(value) FOR name IN ('distance', 'moving_time', 'elapsed_time', 'average_speed',
        'max_speed', 'elev_high', 'elev_low', 'average_cadence', 'average_heartrate',
        'max_heartrate', 'calories', 'suffer_score'))
)
SELECT subject_id, activity_id::BIGINT AS activity_id,
    nullif(body ->> 'external_id', '') AS external_id,
    nullif(body ->> 'device_name', '') AS device_name,
    nullif(body ->> '$.gear.name', '') AS gear_name,
    nullif(body ->> 'name', '') AS activity_name,
    nullif(regexp_replace(regexp_replace(body ->> 'sport_type', '^Workout$', 'Martial Arts'),
        '([a-z])([A-Z])', '\1 \2', 'g'), '') AS sport_type,
    instant AS start_date,
    measures.* EXCLUDE (subject_id, activity_id),
    nullif(body ->> 'private_note', '') AS private_note,
    nullif(body ->> '$.map.polyline', '') AS map_polyline
FROM full_workout_documents
JOIN measures USING (subject_id, activity_id)
LEFT JOIN time_text_parse ON time_text = (body ->> 'start_date')
