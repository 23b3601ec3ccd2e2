-- Every measure of the nine health tables: `staged` with two places, and as `loaded`.
-- A measure starts as a fraction of whole numbers, so that ties are rounded to even exactly.
WITH summaries AS (
    SELECT *, try_cast(date_components AS DATE) AS date
    FROM activity_summaries
    WHERE regexp_full_match(date_components, '\d{4}-\d\d-\d\d') AND date IS NOT NULL
        AND list_count([date_components, active_energy_burned, active_energy_burned_goal,
            active_energy_burned_unit, apple_exercise_time, apple_exercise_time_goal,
            apple_stand_hours, apple_stand_hours_goal]) >= 4
    QUALIFY summary_id = max(summary_id) OVER (PARTITION BY subject_id, date)
), named(metric, table_group, column_name, grain, figure) AS (
    VALUES ('StepCount', 'steps', 'step_count', 'hour', 'sum'),
        ('LowHeartRateEvent', 'low_hr_event', 'low_hr_event', 'hour', 'sum'),
        ('HeartRate', 'heart_rate', 'avg_hr', 'hour', 'mean'),
        ('BloodGlucose', 'blood_glucose', 'avg_blood_glucose_mmol', 'hour', 'mean'),
        ('BasalEnergyBurned', 'daily_activity', 'basal_energy_kcal', 'day', 'sum'),
        ('FlightsClimbed', 'daily_activity', 'flight_climbed', 'day', 'sum'),
        ('MindfulSession', 'daily_activity', 'mindful_count', 'day', 'count'),
        ('MindfulSession', 'daily_activity', 'mindful_duration', 'day', 'minutes')
    UNION ALL
    SELECT metric, table_group, output_column, grain, agg_kind
    FROM metric_catalogue WHERE grain = 'day' AND agg_kind = 'mean'
), fractions AS (
    SELECT subject_id, table_group, date, if(grain = 'hour', hour, -1) AS slot, column_name,
        sum(CASE figure WHEN 'count' THEN 1 WHEN 'minutes' THEN seconds ELSE nanos END) AS above,
        CASE figure WHEN 'count' THEN 1 WHEN 'minutes' THEN 60 WHEN 'sum' THEN 1000000000
            ELSE count(*) * 1000000000 END AS below
    FROM trusted_health_records JOIN named USING (metric)
    WHERE grain = 'day' OR hour IS NOT NULL
    GROUP BY subject_id, table_group, date, slot, column_name, figure
    UNION ALL
    SELECT subject_id, 'daily_activity', date, -1, column_name,
        CASE WHEN regexp_full_match(trim(written), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN round(written::DOUBLE * 1e9)::HUGEINT END, 1000000000
    FROM summaries UNPIVOT INCLUDE NULLS (written FOR column_name IN
        (active_energy_burned, apple_exercise_time, apple_stand_hours))
    UNION ALL
    SELECT subject_id, 'sleep', date, -1, column_name, seconds, 3600
    FROM sleep_seconds UNPIVOT (seconds FOR column_name IN
        (time_in_bed, total_sleep, awake, asleep_core, asleep_deep, asleep_rem, asleep_unspecified))
), staged AS (
    SELECT *, abs(above) * 100 // below AS cents, 2 * (abs(above) * 100 % below) AS rest,
        (sign(above) * (cents + (rest > below OR rest = below AND cents % 2 = 1)::INT))
            ::DECIMAL(30, 0) * 0.01 AS staged,
        CASE WHEN column_name IN ('step_count', 'flight_climbed', 'apple_exercise_time') THEN 65535
            WHEN column_name IN ('low_hr_event', 'mindful_count', 'apple_stand_hours') THEN 255
            WHEN column_name IN ('basal_energy_kcal', 'active_energy_burned') THEN 9999.99
            WHEN column_name IN ('run_stride_len_m', 'run_vert_osc_cm', 'avg_run_spd_kmh')
                OR table_group = 'sleep' THEN 99.99
            ELSE 999.99 END AS high,
        if(high IN (255, 65535), 0, -high) AS low,
        if(low = 0, round(staged), staged) AS rounded
    FROM fractions
)
SELECT subject_id, table_group, date, slot AS hour, column_name, staged,
    CASE WHEN rounded < low THEN low WHEN rounded > high THEN high ELSE rounded END AS loaded,
    rounded NOT BETWEEN low AND high AS clamped
FROM staged
