SELECT row_id, c.subject_id, c.export_no, c.transaction_id,
    concat_ws(',', if(c.transaction_id IS NULL, 'transaction_id', NULL),
        if(c.category_a IS NULL, 'category_a', NULL), if(c.category_b IS NULL, 'category_b', NULL),
        if(c.outlet IS NULL, 'outlet', NULL), if(c.date IS NULL, 'date', NULL)) AS reasons,
    raw.date_text,
    EXISTS (SELECT 1 FROM spend_load l
        WHERE l.subject_id = c.subject_id AND l.transaction_id = c.transaction_id)
        AS loaded_elsewhere
FROM spend_clean c JOIN spend_rows raw USING (row_id)
ANTI JOIN accepted_spend_lines USING (row_id)
