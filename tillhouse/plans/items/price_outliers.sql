SELECT transaction_id, item_id, currency, price,
       quantile_disc(price, 0.5) OVER offer AS median_price, count(*) OVER offer AS group_rows
FROM sales
WHERE item_id IS NOT NULL
WINDOW offer AS (PARTITION BY item_id, currency)
QUALIFY group_rows >= 5 AND (price > 5 * median_price OR 5 * price < median_price)
