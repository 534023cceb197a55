WITH routes AS (
    SELECT event_id, user_id, page, action, instant, is_valid, timezone('UTC', landed_at)::DATE + 1 AS run_date
    FROM judged_click_lines
    UNION ALL SELECT event_id, user_id, page, action, instant, is_valid, run_date FROM judged_clicks
    UNION ALL
    SELECT event_id, user_id, page, action, instant, is_valid, timezone('UTC', arrived_at)::DATE + 1
    FROM judged_payloads
)
SELECT event_id, user_id, page, action, instant AS ts, year(run_date)::INTEGER AS processed_time_year,
       month(run_date)::INTEGER AS processed_time_month, day(run_date)::INTEGER AS processed_time_day
FROM routes
WHERE is_valid
