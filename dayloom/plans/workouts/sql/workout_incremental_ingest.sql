WITH sizes AS (
    SELECT subject_id, activity_id, count(*)::INT AS leaves FROM workout_json_flatten GROUP BY 1, 2
)
SELECT subject_id, activity_id, 'known' AS state, NULL::INT AS field_count FROM workout_ledger
UNION
SELECT subject_id, activity_id,
    CASE WHEN outcome = 'missing' THEN 'missing' WHEN leaves >= 20 THEN 'stored' ELSE 'sparse' END,
    CASE WHEN outcome = 'fetched' THEN coalesce(leaves, 0) END
FROM workout_detail_fetch LEFT JOIN sizes USING (subject_id, activity_id)
WHERE outcome IN ('fetched', 'missing')
