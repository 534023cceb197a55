SELECT currency, grouping(country, item_category, payment_type)::INTEGER AS rolled_up,
       country, item_category, payment_type, count(*) AS transaction_count, sum(total) AS revenue
FROM sales
LEFT JOIN current_users USING (user_id)
GROUP BY currency, CUBE (country, item_category, payment_type)
