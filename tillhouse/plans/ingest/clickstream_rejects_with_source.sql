SELECT file_path, line_no, event_id, user_id, page, action, ts, corrupt_line, count(*) OVER alike AS copies
FROM (SELECT *, CASE WHEN document IS NULL THEN line_text END AS corrupt_line FROM judged_click_lines)
WHERE NOT is_valid
WINDOW alike AS (PARTITION BY event_id, user_id, page, action, ts, corrupt_line)
QUALIFY row_number() OVER (alike ORDER BY file_path, line_no) = 1
