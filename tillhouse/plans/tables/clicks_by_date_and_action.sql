SELECT instant::DATE AS event_date, nullif(action, '') AS action,
       count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM valid_clicks
GROUP BY 1, 2
