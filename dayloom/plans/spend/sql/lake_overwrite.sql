SELECT * FROM spend_clean QUALIFY export_no = max(export_no) OVER (PARTITION BY subject_id)
