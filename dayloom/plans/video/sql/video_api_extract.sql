SELECT subject_id, feed, item_no, sync_no, published_text, title, description
FROM video_feed_items
