WITH credited AS (
    SELECT page_path, currency, total
    FROM (SELECT *, row_number() OVER () AS sale_no FROM timed_sales) AS sale
    LEFT JOIN (SELECT * FROM timed_clicks WHERE page_path NOT IN ('/cart', '/checkout')) AS click
        ON click.user_id = sale.user_id AND click.instant BETWEEN sale.instant - INTERVAL 24 HOUR AND sale.instant
    QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY click.instant DESC, page_path) = 1
)
SELECT page_path, currency, count(*) AS transaction_count, sum(total) AS revenue
FROM credited
GROUP BY ALL
