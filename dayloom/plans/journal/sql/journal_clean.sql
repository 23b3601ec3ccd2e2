WITH blanked AS (
    SELECT entry_id, subject_id, nullif(COLUMNS(* EXCLUDE (entry_id, subject_id)), '')
    FROM journal_entries
), timed AS (
    SELECT *, full_date || ' ' || regexp_replace(upper(time_text), '[^A-Z0-9:-]', '', 'g') AS typed,
        CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d (0?[1-9]|1[0-2]):\d\d[AP]M')
            THEN try_strptime(typed, '%Y-%m-%d %I:%M%p') END AS wall,
        timezone('UTC', wall - INTERVAL 1 HOUR) AS in_summer
    FROM blanked
    WHERE list_count([full_date, date_text, weekday, time_text, mood, activities, note_title, note])
        >= 5
)
SELECT entry_id, subject_id,
    if(timezone('Europe/London', in_summer) = wall, in_summer, timezone('UTC', wall)) AS date_time,
    try_cast(regexp_extract(mood, '^ *(\+?\d+) *(-|$)', 1) AS INT) AS mood_score,
    nullif(regexp_extract(mood, '(?s)-(.*)', 1), '') AS mood_category,
    note_title, note, activities
FROM timed
