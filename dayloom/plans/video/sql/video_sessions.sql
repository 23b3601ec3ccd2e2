WITH gaps AS (
    SELECT *, epoch(published_at)
        - epoch(lag(published_at) OVER (PARTITION BY subject_id ORDER BY published_at)) AS gap
    FROM video_activity_load
), labelled AS (
    SELECT *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY subject_id ORDER BY published_at) AS sitting
    FROM gaps
)
SELECT subject_id, min(published_at) AS started_at, max(published_at) AS ended_at,
    count(*) AS events, count(*) FILTER (activity_type = 'Liked') AS likes,
    count(DISTINCT channel_id) AS channels
FROM labelled
GROUP BY subject_id, sitting
