WITH pieces AS (
    SELECT subject_id, entry_id, date_time, unnest(tags) AS tag, unnest(range(len(tags))) AS place
    FROM (SELECT *, string_split(activities, ' | ') AS tags FROM journal_clean)
)
SELECT subject_id,
    row_number() OVER (PARTITION BY subject_id ORDER BY pieces.entry_id, place) AS id,
    pieces.entry_id, date_time, nullif(tag, '') AS activities,
    mood.entry_id AS parent_entry_id, coalesce(mood.accepted, false) AS accepted
FROM pieces LEFT JOIN staged_moods mood USING (subject_id, date_time)
