WITH batched AS (
    SELECT *, strftime(timezone('UTC', fetched_at), '%Y-%m') AS batch FROM full_workout_documents
)
SELECT column_name, min(batch) AS first_batch, count(DISTINCT batch)::INT AS batches,
    count(*) AS filled_rows, (SELECT count(*) FROM batched) - count(*) AS null_rows
FROM batched JOIN workout_json_flatten USING (subject_id, activity_id)
GROUP BY column_name
