SELECT instant::DATE AS sale_date, country, currency, count(*) AS transaction_count, sum(total) AS revenue
FROM sales
JOIN current_users USING (user_id)
GROUP BY ALL
