SELECT click.user_id, clicked_at, count(total) AS transaction_count, coalesce(sum(total), 0) AS revenue
FROM (SELECT DISTINCT user_id, instant AS clicked_at FROM timed_clicks WHERE action = 'purchase') AS click
LEFT JOIN timed_sales AS sale
    ON sale.user_id = click.user_id AND sale.instant BETWEEN clicked_at AND clicked_at + INTERVAL 15 MINUTE
GROUP BY ALL
