SELECT user_id,
       CASE WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'rejected' ELSE 'missing' END AS reason,
       count(*) - count(total) AS click_count, count(total) AS transaction_count, coalesce(sum(total), 0) AS revenue
FROM (SELECT user_id, total FROM sales UNION ALL SELECT user_id, NULL FROM valid_clicks)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM valid_users)
GROUP BY user_id
