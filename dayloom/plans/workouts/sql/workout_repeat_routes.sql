WITH RECURSIVE shapes AS (
    SELECT * FROM workout_route_decode JOIN workout_clean USING (subject_id, activity_id)
    WHERE valid
), links AS (
    SELECT subject_id, a.activity_id, b.activity_id AS other_id
    FROM shapes a JOIN shapes b USING (subject_id, sport_type)
    WHERE least(a.length_m, b.length_m) >= 0.9 * greatest(a.length_m, b.length_m)
        AND 100 >= list_max(list_transform(
            [[a.start_lat, a.start_lon, b.start_lat, b.start_lon],
                [a.end_lat, a.end_lon, b.end_lat, b.end_lon]],
            lambda p: 2 * 6371008.8 * asin(sqrt(pow(sin(radians(p[3] - p[1]) / 2), 2)
                + cos(radians(p[1])) * cos(radians(p[3]))
                * pow(sin(radians(p[4] - p[2]) / 2), 2)))))
), reached(subject_id, activity_id, origin) AS (
    SELECT subject_id, activity_id, activity_id FROM shapes
    UNION
    SELECT subject_id, other_id, origin FROM reached JOIN links USING (subject_id, activity_id)
), routed AS (
    SELECT subject_id, activity_id, min(origin) AS route_id FROM reached GROUP BY 1, 2
)
SELECT subject_id, activity_id, route_id,
    (count(*) OVER (PARTITION BY subject_id, route_id))::INT AS efforts,
    (row_number() OVER (PARTITION BY subject_id, route_id
        ORDER BY moving_time NULLS LAST, activity_id))::INT AS effort_rank
FROM routed JOIN shapes USING (subject_id, activity_id)
