SELECT * EXCLUDE (file_path, instant)
FROM judged_tab_lines
