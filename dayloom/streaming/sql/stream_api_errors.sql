WITH responses AS (
    SELECT DISTINCT response_id, feed, http_status, fetched_at FROM api_pages
    UNION ALL
    SELECT DISTINCT response_id, 'details', http_status, fetched_at FROM workout_responses
)
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status = 401) AS token_expired,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status NOT IN (200, 429, 401, 404)) AS failed
FROM responses
GROUP BY 1, 2
