SELECT subject_id, tag, count(*) FILTER (list_contains(tags, tag)) AS entries,
    avg(mood_score) FILTER (list_contains(tags, tag)) AS mood_with,
    avg(mood_score) FILTER (NOT list_contains(tags, tag)) AS mood_without
FROM (SELECT DISTINCT subject_id, unnest(tags) AS tag FROM tagged_entries)
JOIN tagged_entries USING (subject_id)
GROUP BY subject_id, tag
