-- The last merged row of each id, before anything is cut.
SELECT * EXCLUDE (history_id, cell_no, item_no)
FROM merged_video_events
WHERE published_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id, id ORDER BY history_id DESC, cell_no DESC, item_no DESC) = 1
