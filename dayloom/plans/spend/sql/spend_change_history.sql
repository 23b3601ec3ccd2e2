-- Every transaction is looked up in every export of its person; a version begins where it differs.
WITH states AS (
    SELECT subject_id, transaction_id, export_no,
        arg_max({category_a: category_a, category_b: category_b, outlet: outlet,
            description: description, amount: amount, date: date, period: period}, row_id) AS line
    FROM spend_clean
    WHERE transaction_id IS NOT NULL
    GROUP BY 1, 2, 3
), turns AS (
    SELECT subject_id, transaction_id, export_no, line
    FROM (SELECT DISTINCT subject_id, transaction_id FROM states)
    JOIN (SELECT DISTINCT subject_id, export_no FROM spend_clean) USING (subject_id)
    LEFT JOIN states USING (subject_id, transaction_id, export_no)
    QUALIFY line IS DISTINCT FROM
        lag(line) OVER (PARTITION BY subject_id, transaction_id ORDER BY export_no)
), versions AS (
    SELECT subject_id, transaction_id, (count(line) OVER history)::INT AS version,
        export_no AS from_export, lead(export_no) OVER history AS until_export,
        CASE WHEN lead(line) OVER history IS NOT NULL THEN 'changed'
            WHEN until_export IS NOT NULL THEN 'deleted' END AS ended_by,
        line
    FROM turns
    WINDOW history AS (PARTITION BY subject_id, transaction_id ORDER BY export_no)
)
SELECT * EXCLUDE (line), unnest(line) FROM versions WHERE line IS NOT NULL
