WITH hours AS (
    SELECT *
    FROM (SELECT subject_id, date, column_name, loaded FROM health_measures
        WHERE table_group = 'sleep')
    PIVOT (max(loaded) FOR column_name IN ('time_in_bed', 'total_sleep', 'awake', 'asleep_core',
        'asleep_deep', 'asleep_rem', 'asleep_unspecified'))
)
SELECT subject_id, date, source_name[1:50] AS source_name, bed_time, awake_time,
    hours.* EXCLUDE (subject_id, date)
FROM sleep_seconds JOIN hours USING (subject_id, date)
