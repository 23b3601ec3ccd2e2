SELECT subject_id, a.activity_id AS activity_a, b.activity_id AS activity_b,
    (least(a.closes, b.closes) - greatest(a.opens, b.opens))::BIGINT AS overlap_seconds,
    coalesce(a.sport_type = b.sport_type, false) AS same_sport
FROM dated_workouts a JOIN dated_workouts b USING (subject_id)
WHERE a.activity_id < b.activity_id AND a.closes > a.opens AND b.closes > b.opens
    AND 2 * overlap_seconds >= greatest(a.closes - a.opens, b.closes - b.opens)
