SELECT * EXCLUDE (history_id, cell_no, item_no) FROM merged_video_events
