SELECT subject_id, transaction_id, unnest(stored) FROM accepted_spend_lines WHERE stands
