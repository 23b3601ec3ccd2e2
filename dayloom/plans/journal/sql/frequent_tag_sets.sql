-- Every subset of every entry's tags is listed and counted.
WITH subsets AS (
    SELECT *, list_filter(tags, lambda tag, place: (mask >> (place - 1)) & 1 = 1) AS items
    FROM (SELECT *, unnest(range(1, 1::BIGINT << len(tags))) AS mask FROM tagged_entries)
)
SELECT array_to_string(items, ' | ') AS tag_set, len(items)::INT AS set_size, count(*) AS entries,
    count(DISTINCT subject_id) AS subjects, avg(mood_score) AS mean_mood
FROM subsets
GROUP BY items
HAVING entries >= 2 AND 200 * entries >= (SELECT count(*) FROM tagged_entries WHERE len(tags) > 0)
