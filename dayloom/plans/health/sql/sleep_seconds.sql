-- The nights that are kept, with their durations in seconds.
WITH nights AS (
    SELECT subject_id, date, first(source_name ORDER BY created_at, record_id) AS source_name,
        min(started_at) AS bed_time, max(ended_at) AS awake_time,
        (epoch(max(ended_at)) - epoch(min(started_at)))::HUGEINT AS time_in_bed,
        coalesce(sum(seconds) FILTER (stage = 'InBed'),
            sum(seconds) FILTER (stage = 'AsleepUnspecified')) AS total_sleep,
        sum(seconds) FILTER (stage = 'Awake') AS reported_awake,
        sum(seconds) FILTER (stage = 'AsleepCore') AS asleep_core,
        sum(seconds) FILTER (stage = 'AsleepDeep') AS asleep_deep,
        sum(seconds) FILTER (stage = 'AsleepREM') AS asleep_rem,
        sum(seconds) FILTER (stage = 'AsleepUnspecified') AS asleep_unspecified
    FROM trusted_health_records
    WHERE metric = 'SleepAnalysis' AND seconds IS NOT NULL
    GROUP BY subject_id, date
)
SELECT *, coalesce(reported_awake, nullif(time_in_bed - total_sleep, 0)) AS awake
FROM nights
WHERE awake IS NULL OR awake >= 0
