SELECT user_id, count(*) AS transaction_count, sum(total) AS revenue, count(DISTINCT item_category) AS category_count
FROM sales
WHERE user_id IS NOT NULL
GROUP BY user_id
