SELECT subject_id, id, entry_id, date_time, activities,
    if(date_time IS NULL, 'no_time', 'parent_rejected') AS reason, parent_entry_id
FROM staged_tags
WHERE NOT accepted
