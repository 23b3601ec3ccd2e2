-- The records of each day's best source; `nanos` is the value in billionths, for exact sums.
SELECT *, coalesce(reading, 1.0) AS value, round(coalesce(reading, 1.0) * 1e9)::HUGEINT AS nanos,
    (epoch(ended_at) - epoch(started_at))::BIGINT AS seconds,
    string_split(original_value, 'SleepAnalysis')[-1] AS stage
FROM typed_health_records JOIN source_ranks USING (source_name)
WHERE date IS NOT NULL
QUALIFY source_rank = min(source_rank) OVER (PARTITION BY subject_id, metric, date)
