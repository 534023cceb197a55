SELECT run_date, count(*) AS click_count, count(DISTINCT (event_id, user_id, page, action, ts)) AS distinct_clicks
FROM valid_clicks
GROUP BY run_date
