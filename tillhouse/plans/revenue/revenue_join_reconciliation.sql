SELECT match_count, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
       sum(total) AS booked_revenue, sum(total) * match_count AS reported_revenue
FROM (SELECT *, (SELECT count(*) FROM valid_users WHERE valid_users.user_id = sales.user_id) AS match_count FROM sales)
GROUP BY match_count
