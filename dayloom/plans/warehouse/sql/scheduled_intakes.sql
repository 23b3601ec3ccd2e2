-- Which of the three rehearsed runs takes each history, journal and sync. (Whether an XML export or
-- a workbook can be read is beyond SQL.) The second run comes 47 hours after the first, so it takes
-- nothing for a copy that the first has made. By the third, no copy is fresh.
WITH inputs AS (
    SELECT subject_id, 'history' AS dataset, history_id AS input_id, exported_at AS run_at,
        true AS readable
    FROM video_history
    UNION ALL
    SELECT subject_id, 'journal', file_id, landed_at, true
    FROM sheet_files WHERE file_name = 'journal.csv'
    UNION ALL
    SELECT subject_id, feed, sync_no, max(fetched_at), status = 'complete'
    FROM api_pages JOIN feed_sync_report USING (subject_id, feed, sync_no)
    WHERE feed <> 'activities'
    GROUP BY subject_id, feed, sync_no, status
), landings AS (
    SELECT run_at FROM inputs
    UNION ALL SELECT exported_at FROM health_exports
    UNION ALL SELECT landed_at FROM sheet_files WHERE file_name = 'spend.xlsm'
    UNION ALL SELECT fetched_at FROM workout_responses
), aged AS (
    SELECT *, (epoch_us((SELECT max(run_at) FROM landings)) - epoch_us(run_at)) / 3.6e9 AS hours_old
    FROM inputs
)
SELECT subject_id, dataset, input_id, readable,
    CASE WHEN hours_old >= 72 THEN 1
        WHEN hours_old < 25 THEN 3
        WHEN bool_or(readable AND hours_old >= 72) OVER (PARTITION BY subject_id, dataset) THEN 3
        ELSE 2 END AS run_no
FROM aged
