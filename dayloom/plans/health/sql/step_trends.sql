SELECT subject_id, today.date, today.steps,
    avg(other.steps) FILTER (today.date - other.date < 7) AS mean_7d,
    avg(other.steps) AS mean_28d, count(*)::INT AS days_28d,
    today.steps - max(other.steps) FILTER (today.date - other.date = 7) AS change_7d
FROM daily_steps today JOIN daily_steps other USING (subject_id)
WHERE today.date - other.date BETWEEN 0 AND 27
GROUP BY 1, 2, 3
