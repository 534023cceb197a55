WITH judged AS (
    SELECT 'users_sample' AS dataset, is_valid, count(*) AS copies
    FROM judged_user_lines
    GROUP BY is_valid, user_id, signup_date, country, age, signup_channel
    UNION ALL
    SELECT 'transactions_sample', is_valid, count(*)
    FROM judged_transaction_lines
    GROUP BY is_valid, transaction_id, user_id, item_id, item_category, price, quantity, total, currency,
             payment_type, created_at
    UNION ALL
    SELECT 'clickstream', is_valid, count(*)
    FROM judged_click_lines
    GROUP BY is_valid, event_id, user_id, page, action, ts
)
SELECT dataset,
       coalesce(sum(copies) FILTER (is_valid), 0)::BIGINT AS valid_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       coalesce(sum(copies) FILTER (NOT is_valid), 0)::BIGINT AS invalid_rows
FROM (VALUES ('users_sample'), ('transactions_sample'), ('clickstream')) AS datasets (dataset)
LEFT JOIN judged USING (dataset)
GROUP BY dataset
