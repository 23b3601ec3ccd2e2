-- The recurrence written out: every earlier day counts, faded by its distance.
WITH loads AS (
    SELECT subject_id, date AS trained_on, sum(coalesce(suffer_score, 0)) AS effort
    FROM dated_workouts
    GROUP BY 1, 2
), calendar AS (
    SELECT subject_id,
        min(trained_on) + unnest(range(max(trained_on) - min(trained_on) + 1))::INT AS date
    FROM loads
    GROUP BY subject_id
)
SELECT subject_id, date, sum(if(trained_on = date, effort, 0)) AS day_load,
    sum(effort / 42 * pow(41 / 42, date - trained_on)) AS fitness,
    sum(effort / 7 * pow(6 / 7, date - trained_on)) AS fatigue
FROM calendar JOIN loads USING (subject_id)
WHERE trained_on <= date
GROUP BY 1, 2
