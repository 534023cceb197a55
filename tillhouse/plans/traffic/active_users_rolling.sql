WITH visits AS (
    SELECT DISTINCT user_id, instant::DATE AS visit_date, min(instant::DATE) OVER (PARTITION BY user_id) AS first_date
    FROM timed_clicks
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (visit_date = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (visit_date > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users
FROM (SELECT DISTINCT visit_date AS activity_date FROM visits)
JOIN visits ON visit_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
