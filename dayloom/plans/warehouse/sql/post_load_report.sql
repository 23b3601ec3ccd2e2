WITH marks AS (
    SELECT table_name, subject_id, side FROM warehouse_rows
    WHERE table_name <> 'spend' OR side = 'loaded'
    UNION ALL
    SELECT 'spend', subject_id, 'staged' FROM lake_overwrite
    UNION ALL
    SELECT table_name, subject_id, 'differs' FROM altered_values
    WHERE table_name <> 'spend'
    GROUP BY table_name, subject_id, row_key
    UNION ALL
    SELECT 'spend', s.subject_id, 'differs'
    FROM lake_overwrite s LEFT JOIN spend_load l USING (subject_id, transaction_id)
    WHERE l.date IS NULL
        OR (s.category_a, s.category_b, s.outlet, s.description, s.amount, s.date, s.period)
        IS DISTINCT FROM
        (l.category_a, l.category_b, l.outlet, l.description, l.amount::DOUBLE, l.date, l.period)
)
SELECT table_name, subject_id, count(*) FILTER (side = 'staged') AS staged_rows,
    count(*) FILTER (side = 'loaded') AS loaded_rows,
    if(staged_rows = loaded_rows, count(*) FILTER (side = 'differs'), NULL) AS differing_rows,
    CASE WHEN differing_rows IS NULL THEN 'count_mismatch'
        WHEN differing_rows > 0 THEN 'value_mismatch' ELSE 'passed' END AS status
FROM marks
GROUP BY table_name, subject_id
