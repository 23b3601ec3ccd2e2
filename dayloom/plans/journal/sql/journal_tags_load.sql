SELECT subject_id, id, date_time, activities[1:50] AS activities FROM staged_tags WHERE accepted
