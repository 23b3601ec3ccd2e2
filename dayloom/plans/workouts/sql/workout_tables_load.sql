WITH metrics AS (
    SELECT * REPLACE (max_heartrate::INT AS max_heartrate, suffer_score::INT AS suffer_score)
    FROM (SELECT subject_id, activity_id, column_name, loaded FROM workout_measures)
    PIVOT (max(loaded) FOR column_name IN ('distance', 'moving_time', 'elapsed_time',
        'average_speed', 'max_speed', 'average_cadence', 'average_heartrate', 'max_heartrate',
        'calories', 'suffer_score'))
)
SELECT subject_id, activity_id, external_id[1:100] AS external_id,
    device_name[1:50] AS device_name, activity_name[1:50] AS activity_name,
    sport_type[1:50] AS sport_type, start_date, gear_name[1:50] AS gear_name,
    private_note[1:100] AS private_note, map_polyline, metrics.* EXCLUDE (subject_id, activity_id)
FROM workout_clean LEFT JOIN metrics USING (subject_id, activity_id)
