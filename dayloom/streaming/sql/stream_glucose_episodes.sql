WITH instants AS (
    SELECT subject_id, started_at, max(reading) AS value,
        epoch(started_at - lag(started_at) OVER (PARTITION BY subject_id ORDER BY started_at))
            AS gap
    FROM typed_health_records JOIN source_ranks USING (source_name)
    WHERE metric = 'BloodGlucose' AND started_at IS NOT NULL AND reading IS NOT NULL
    GROUP BY subject_id, started_at
), labelled AS (
    SELECT *, count(*) FILTER (value <= 10 OR gap > 1800)
        OVER (PARTITION BY subject_id ORDER BY started_at) AS episode
    FROM instants
)
SELECT subject_id, min(started_at) AS started_at, max(started_at) AS ended_at,
    count(*)::INT AS readings, max(value) AS peak
FROM labelled
WHERE value > 10
GROUP BY subject_id, episode
HAVING readings >= 2
