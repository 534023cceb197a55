SELECT timezone('UTC', later.landed_at)::DATE + 1 AS run_date, count(*) FILTER (earlier.is_valid) AS valid_before,
       count(*) FILTER (later.is_valid) AS valid_after, valid_after - valid_before AS recovered_count,
       count(*) FILTER (NOT later.is_valid) AS invalid_rows,
       count(DISTINCT later.user_id) FILTER (later.is_valid) AS user_count
FROM judged_click_lines AS earlier
JOIN reread_click_lines AS later USING (file_path, line_no)
GROUP BY run_date
