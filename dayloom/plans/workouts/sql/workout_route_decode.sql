WITH routes AS (
    SELECT subject_id, activity_id, regexp_extract_all(map_polyline, '[_-~]*[?-^]') AS numbers,
        array_to_string(numbers, '') = map_polyline AND len(numbers) % 2 = 0 AS valid
    FROM workout_clean
    WHERE map_polyline IS NOT NULL
), decoded AS (
    SELECT *, list_transform(
        list_transform(numbers, lambda digits: list_sum(list_transform(string_split(digits, ''),
            lambda digit, place: (ascii(digit) - 63) % 32 * pow(32, place - 1)))),
        lambda zigzag: if(zigzag % 2 = 1, -(zigzag + 1) / 2, zigzag / 2)) AS changes
    FROM routes
    WHERE valid
), points AS (
    SELECT subject_id, activity_id, n, sum(changes[n]) OVER along / 1e5 AS lat,
        sum(changes[n + 1]) OVER along / 1e5 AS lon
    FROM (SELECT *, unnest(range(1, len(changes), 2)) AS n FROM decoded)
    WINDOW along AS (PARTITION BY subject_id, activity_id ORDER BY n)
), legs AS (
    SELECT *, lag(lat) OVER along AS from_lat, lag(lon) OVER along AS from_lon
    FROM points
    WINDOW along AS (PARTITION BY subject_id, activity_id ORDER BY n)
), shapes AS (
    SELECT subject_id, activity_id, count(*)::INT AS points,
        arg_min(lat, n) AS start_lat, arg_min(lon, n) AS start_lon,
        arg_max(lat, n) AS end_lat, arg_max(lon, n) AS end_lon,
        coalesce(sum(2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(from_lat))
            * pow(sin(radians(lon - from_lon) / 2), 2)))), 0) AS length_m
    FROM legs
    GROUP BY 1, 2
)
SELECT subject_id, activity_id, coalesce(valid, false) AS valid,
    shapes.* EXCLUDE (subject_id, activity_id)
FROM routes LEFT JOIN shapes USING (subject_id, activity_id)
