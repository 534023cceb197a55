WITH viewing AS (
    SELECT user_id, action, instant, instant::DATE AS activity_date,
           min(instant) FILTER (action = 'page_view') OVER (PARTITION BY user_id, instant::DATE) AS viewed_at
    FROM timed_clicks
), carting AS (
    SELECT *, min(instant) FILTER (action = 'add_to_cart' AND instant > viewed_at)
                  OVER (PARTITION BY user_id, activity_date) AS carted_at
    FROM viewing
)
SELECT activity_date, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (viewed_at IS NOT NULL) AS viewed,
       count(DISTINCT user_id) FILTER (carted_at IS NOT NULL) AS carted,
       count(DISTINCT user_id) FILTER (action = 'purchase' AND instant > carted_at) AS purchased
FROM carting
GROUP BY activity_date
