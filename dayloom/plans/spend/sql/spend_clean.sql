WITH blanked AS (
    SELECT row_id, subject_id, export_no, transaction_id, if(isnan(amount), NULL, amount) AS amount,
        nullif(COLUMNS(['category_a', 'category_b', 'outlet', 'description', 'date_text',
            'period_label']), '')
    FROM spend_rows
)
SELECT row_id, subject_id, export_no, transaction_id, category_a, category_b, outlet, description,
    amount,
    try_cast(regexp_extract(date_text,
        '^[\s\pZ]*(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?[\s\pZ]*$', 1) AS DATE)
        AS date,
    period_label AS period
FROM blanked
WHERE list_count([transaction_id::VARCHAR, category_a, category_b, outlet, description,
    amount::VARCHAR, date_text, period_label]) >= 3
