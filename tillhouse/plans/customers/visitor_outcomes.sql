SELECT user_id, count(*) AS past_clicks, EXISTS (
    SELECT 1
    FROM timed_sales AS sale
    WHERE sale.user_id = visitor.user_id AND sale.instant::DATE BETWEEN DATE '2025-11-05' AND DATE '2025-11-18'
) AS bought
FROM timed_clicks AS visitor
WHERE instant < TIMESTAMP '2025-11-05'
GROUP BY user_id
