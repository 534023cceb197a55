SELECT event_id, count(*) AS row_count, count(DISTINCT (user_id, page, action, ts)) AS event_count,
       count(DISTINCT user_id) AS user_count, row_count - event_count AS redelivered_rows, event_count > 1 AS reused
FROM valid_clicks
GROUP BY event_id
HAVING count(*) >= 2
