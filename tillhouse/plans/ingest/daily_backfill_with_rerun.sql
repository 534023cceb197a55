SELECT 'users_sample' AS dataset, run_date, count(*) FILTER (is_valid) AS valid_count,
       count(DISTINCT (user_id, signup_date, country, age, signup_channel)) FILTER (NOT is_valid) AS invalid_count
FROM judged_users
GROUP BY run_date
UNION ALL
SELECT 'transactions_sample', run_date, count(*) FILTER (is_valid),
       count(DISTINCT (transaction_id, user_id, item_id, item_category, price, quantity, total, currency,
                       payment_type, created_at)) FILTER (NOT is_valid)
FROM judged_transactions
GROUP BY run_date
UNION ALL
SELECT 'clickstream', run_date, count(*) FILTER (is_valid),
       count(DISTINCT (event_id, user_id, page, action, ts)) FILTER (NOT is_valid)
FROM judged_clicks
GROUP BY run_date
