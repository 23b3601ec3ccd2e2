WITH placed AS (
    SELECT *, min(source_rank) OVER (PARTITION BY subject_id, metric, date) AS best
    FROM typed_health_records LEFT JOIN source_ranks USING (source_name)
)
SELECT metric, coalesce(source_name, '(none)') AS source_name, count(*) AS records,
    count(*) FILTER (date IS NULL) AS undated,
    count(date) FILTER (source_rank IS NULL) AS unranked,
    count(date) FILTER (source_rank = best) AS kept,
    count(date) FILTER (source_rank > best) AS outranked,
    count(DISTINCT (subject_id, date)) FILTER (date IS NOT NULL AND source_rank = best) AS days_won,
    count(DISTINCT (subject_id, date)) FILTER (date IS NOT NULL AND best IS NULL) AS days_lost
FROM placed
GROUP BY 1, 2
