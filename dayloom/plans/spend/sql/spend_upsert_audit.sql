WITH standing AS (
    SELECT * FROM accepted_spend_lines
    QUALIFY row_id = max(row_id) OVER (PARTITION BY subject_id, export_no, transaction_id)
), fates AS (
    SELECT row_id,
        lag(stored) OVER (PARTITION BY subject_id, transaction_id ORDER BY export_no) AS before,
        CASE WHEN before IS NULL THEN 'added'
            WHEN before IS NOT DISTINCT FROM stored THEN 'unchanged' ELSE 'updated' END AS fate
    FROM standing
)
SELECT c.subject_id, c.export_no, count(*) AS staged,
    count(*) FILTER (a.row_id IS NULL) AS rejected,
    count(a.row_id) FILTER (fate IS NULL) AS superseded,
    count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'updated') AS updated,
    count(*) FILTER (fate = 'unchanged') AS unchanged
FROM spend_clean c
LEFT JOIN accepted_spend_lines a ON a.row_id = c.row_id
LEFT JOIN fates ON fates.row_id = c.row_id
GROUP BY 1, 2
