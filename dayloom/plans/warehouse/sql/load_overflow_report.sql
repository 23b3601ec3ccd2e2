SELECT table_name, column_name, kind, count(*) AS affected_rows,
    count(DISTINCT subject_id) AS subjects
FROM altered_values
WHERE kind <> 'rounded'
GROUP BY 1, 2, 3
