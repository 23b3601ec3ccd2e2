WITH paid AS (
    SELECT DISTINCT subject_id, lower(trim(outlet, ' ')) AS outlet, amount, date
    FROM spend_load
    WHERE amount > 0
), gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY subject_id, outlet, amount ORDER BY date) AS gap
    FROM paid
), runs AS (
    SELECT *, count(*) FILTER (gap NOT BETWEEN 26 AND 35)
        OVER (PARTITION BY subject_id, outlet, amount ORDER BY date) AS run
    FROM gaps
)
SELECT subject_id, outlet, amount, min(date) AS first_date, max(date) AS last_date,
    count(*)::INT AS payments
FROM runs
GROUP BY subject_id, outlet, amount, run
HAVING payments >= 3
