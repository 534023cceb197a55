WITH located AS (
    SELECT country, currency, total
    FROM (SELECT *, row_number() OVER () AS sale_no FROM timed_sales) AS sale
    JOIN valid_users AS upload USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY sale_no
        ORDER BY CASE WHEN upload.landed_at <= sale.instant THEN upload.landed_at END DESC NULLS LAST,
                 upload.landed_at, signup_date DESC, age DESC, country DESC NULLS LAST
    ) = 1
)
SELECT country, currency, count(*) AS transaction_count, sum(total) AS revenue
FROM located
GROUP BY ALL
