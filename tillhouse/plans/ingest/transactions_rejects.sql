SELECT DISTINCT transaction_id, user_id, item_id, item_category, price, quantity, total, currency, payment_type,
       created_at,
       CASE WHEN (price > 0) IS NOT TRUE THEN 'price'
            WHEN (quantity > 0) IS NOT TRUE THEN 'quantity'
            ELSE 'total' END AS failed_rule
FROM judged_transactions
WHERE NOT is_valid
