SELECT split_part(file_path, '/', 4) AS hour_folder,
       count(DISTINCT file_path) AS file_count,
       count(*) AS row_count,
       count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (is_valid AND instant < TIMESTAMP '2025-11-18') AS earlier_count
FROM judged_click_lines
WHERE regexp_full_match(file_path, '2025/11/18/[^/]+/[^/]+')
GROUP BY hour_folder
