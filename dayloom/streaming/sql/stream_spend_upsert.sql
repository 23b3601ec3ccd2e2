SELECT subject_id, transaction_id, export_no, unnest(stored) FROM accepted_spend_lines WHERE stands
