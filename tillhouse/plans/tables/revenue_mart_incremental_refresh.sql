SELECT instant::DATE AS sale_date, item_category, currency, count(*) AS transaction_count,
       sum(quantity)::BIGINT AS units, sum(total) AS revenue, count(DISTINCT user_id) AS buyer_count
FROM sales
GROUP BY ALL
