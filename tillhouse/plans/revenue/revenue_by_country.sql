SELECT country, sum(total) AS revenue
FROM sales
JOIN valid_users USING (user_id)
GROUP BY country
ORDER BY revenue DESC
