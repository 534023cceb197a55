SELECT event_id, user_id, page, action, instant AS ts,
       2025 AS processed_time_year, 11 AS processed_time_month, 19 AS processed_time_day
FROM judged_click_lines
WHERE is_valid
