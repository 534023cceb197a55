SELECT file_path, record_no::INTEGER AS record_no, event_id, user_id, page, action, ts, document IS NULL AS damaged
FROM judged_pieces
