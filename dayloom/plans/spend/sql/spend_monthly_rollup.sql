WITH levelled AS (
    SELECT *, strftime(date, '%Y-%m') AS month, unnest([0, 1, 2]) AS level FROM spend_load
), totals AS (
    SELECT subject_id, month, level, if(level >= 1, category_a, '*') AS category_a,
        if(level = 2, category_b, '*') AS category_b, count(*) AS transactions,
        sum(if(amount > 0, amount, 0)) AS spent, sum(if(amount < 0, -amount, 0)) AS refunded
    FROM levelled
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, spent / nullif(max(spent) OVER (PARTITION BY subject_id, month), 0) AS share FROM totals
