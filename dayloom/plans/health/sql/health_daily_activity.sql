SELECT * REPLACE (mindful_count::INT AS mindful_count, apple_stand_hours::INT AS apple_stand_hours,
    flight_climbed::INT AS flight_climbed, apple_exercise_time::INT AS apple_exercise_time)
FROM (
    SELECT subject_id, date, column_name, loaded FROM health_measures
    WHERE table_group = 'daily_activity'
) PIVOT (max(loaded) FOR column_name IN (
    'mindful_duration', 'mindful_count', 'basal_energy_kcal', 'active_energy_burned',
    'apple_stand_hours', 'flight_climbed', 'apple_exercise_time'))
