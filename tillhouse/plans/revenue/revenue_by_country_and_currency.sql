SELECT country, currency, sum(total) AS revenue
FROM sales
JOIN valid_users USING (user_id)
GROUP BY country, currency
ORDER BY revenue DESC
