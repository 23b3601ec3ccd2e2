WITH sides AS (
    SELECT true AS staged, * EXCLUDE (row_id, export_no)
        REPLACE (amount::VARCHAR::DECIMAL(38, 6) AS amount)
    FROM lake_overwrite
    WHERE transaction_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY subject_id, transaction_id)
    UNION ALL
    SELECT false, * FROM spend_load
), cells AS (
    SELECT subject_id, transaction_id, staged,
        unnest(['category_a', 'category_b', 'outlet', 'description', 'amount', 'date', 'period'])
            AS field,
        unnest([category_a, category_b, outlet, description, amount::VARCHAR, date::VARCHAR,
            period]) AS written
    FROM sides
)
SELECT subject_id, transaction_id, field, 'differs' AS kind,
    max(written) FILTER (staged) AS expected, max(written) FILTER (NOT staged) AS actual
FROM cells
GROUP BY 1, 2, 3
HAVING count(*) = 2 AND expected IS DISTINCT FROM actual
UNION ALL
SELECT subject_id, transaction_id, '*', if(bool_or(staged), 'not_loaded', 'not_staged'), NULL, NULL
FROM sides
GROUP BY 1, 2
HAVING count(*) = 1
