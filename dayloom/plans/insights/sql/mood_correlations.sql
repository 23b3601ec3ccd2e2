SELECT subject_id, factor, count(*)::INT AS days,
    CASE WHEN count(DISTINCT mood) > 1 AND count(DISTINCT value) > 1
        THEN round(corr(mood, value), 6) END AS correlation
FROM person_day_overview UNPIVOT (value FOR factor IN (steps, total_sleep, avg_resting_hr, spent))
WHERE mood IS NOT NULL
GROUP BY subject_id, factor
HAVING days >= 3
