SELECT subject_id, export_no, count(*) AS line_count,
    count(COLUMNS(* EXCLUDE (row_id, subject_id, export_no))) AS "filled_\0",
    count(transaction_id || category_a || category_b || outlet || description || amount || date
        || period) AS complete_lines,
    count(DISTINCT transaction_id) AS distinct_ids, min(transaction_id) AS min_id,
    coalesce(distinct_ids = line_count AND min_id > 0, false) AS key_ok
FROM spend_clean
GROUP BY subject_id, export_no
