WITH figures AS (
    SELECT subject_id, metric, date, source_name,
        if(agg_kind = 'sum', sum(value), avg(value)) AS figure
    FROM health_records_enrich JOIN metric_catalogue USING (metric)
    WHERE agg_kind IN ('sum', 'mean')
    GROUP BY subject_id, metric, date, source_name, agg_kind
)
SELECT metric, a.source_name AS source_a, b.source_name AS source_b, count(*) AS days,
    avg(a.figure) AS mean_a, avg(b.figure) AS mean_b, avg(abs(a.figure - b.figure)) AS mean_abs_gap
FROM figures a JOIN figures b USING (subject_id, metric, date)
WHERE a.source_name < b.source_name
GROUP BY 1, 2, 3
