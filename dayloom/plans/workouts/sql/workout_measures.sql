-- Every non-null measure of the workout metrics table, as `staged` and as `loaded`.
WITH limits(column_name, places, low, high) AS (
    VALUES ('distance', 1, -99999.9, 99999.9), ('moving_time', 2, -999.99, 999.99),
        ('elapsed_time', 2, -999.99, 999.99), ('average_speed', 2, -99.99, 99.99),
        ('max_speed', 2, -999.99, 999.99), ('average_cadence', 1, -999.9, 999.9),
        ('average_heartrate', 1, -999.9, 999.9), ('max_heartrate', 0, 0, 255),
        ('calories', 1, -9999.9, 9999.9), ('suffer_score', 0, 0, 255)
), listed AS (
    SELECT subject_id, activity_id, column_name, value::DECIMAL(30, 2) AS staged
    FROM workout_clean UNPIVOT (value FOR column_name IN (distance, moving_time, elapsed_time,
        average_speed, max_speed, average_cadence, average_heartrate, max_heartrate, calories,
        suffer_score))
)
SELECT listed.*,
    CASE places WHEN 0 THEN round(staged) WHEN 1 THEN round(staged, 1) ELSE staged END AS rounded,
    least(greatest(rounded, low), high) AS loaded, rounded <> loaded AS clamped
FROM listed JOIN limits USING (column_name)
