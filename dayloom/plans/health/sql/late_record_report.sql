WITH lags AS (
    SELECT *, (epoch(created_at) - epoch(started_at))::BIGINT AS lag FROM typed_health_records
)
SELECT metric, strftime(date, '%Y-%m') AS month, count(*) AS records,
    count(*) FILTER (date <> start_day) AS other_day,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
    max(lag) AS max_lag_seconds,
    count(*) FILTER (epoch(landed_at) - epoch(created_at) > 48 * 3600) AS landed_late
FROM lags
WHERE lag IS NOT NULL
GROUP BY 1, 2
