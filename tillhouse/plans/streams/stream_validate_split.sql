SELECT landed_at::DATE AS landing_date, count(*) FILTER (is_valid) AS valid_count,
       count(DISTINCT (event_id, user_id, page, action, ts)) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (NOT is_valid) AS invalid_rows
FROM judged_clicks
GROUP BY landing_date
