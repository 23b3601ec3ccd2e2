SELECT trimmed AS lead_text, count(*) AS cells, count(DISTINCT subject_id) AS subjects,
    regexp_matches(trimmed, '^(Liked|Disliked|Subscribed|Voted|Saved)') AS kept
FROM history_tokens
WHERE place = 0
GROUP BY trimmed
