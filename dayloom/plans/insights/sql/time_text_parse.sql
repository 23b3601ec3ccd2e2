WITH texts(time_text) AS (
    SELECT creation_date FROM health_records
    UNION SELECT CASE WHEN json_valid(body) THEN body ->> 'start_date' END
        FROM workout_responses WHERE http_status = 200
    UNION SELECT published_text FROM video_feed_items
    UNION SELECT published_text FROM video_history_extract
), split AS (
    SELECT time_text, unnest(regexp_extract(
        trim(regexp_replace(time_text, '[\s\pZ]+', ' ', 'g'), ' '),
        '^(.*?)(?: ?(Z|GMT|UTC|BST|([+-])(\d\d):?(\d\d)))?$',
        ['written', 'zone', 'sign', 'hours', 'minutes']))
    FROM texts
    WHERE time_text IS NOT NULL
), shaped AS (
    SELECT *, CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN 1
            WHEN regexp_full_match(written, '(?i)\d{4}-\d\d-\d\d \d\d?:\d\d[AP]M') THEN 2
            WHEN regexp_full_match(written, '(?i)[a-z]{3} \d\d?, \d{4}, \d\d?:\d\d:\d\d [AP]M')
                THEN 3
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 4
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}') THEN 5
        END AS shape,
        CASE WHEN shape = 2 THEN try_strptime(written, '%Y-%m-%d %I:%M%p')
            WHEN shape = 3 THEN try_strptime(written, '%b %d, %Y, %I:%M:%S %p')
            WHEN shape > 0 THEN try_strptime(replace(written[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS wall,
        CASE WHEN zone = 'BST' THEN 60
            WHEN sign <> '' THEN (sign || '1')::INT * (hours::INT * 60 + minutes::INT)
            ELSE 0 END AS ahead
    FROM split
)
SELECT time_text, if(wall IS NULL, NULL, shape) AS layout,
    timezone('UTC', wall - to_minutes(ahead)) AS instant
FROM shaped
