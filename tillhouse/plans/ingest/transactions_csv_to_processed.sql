SELECT transaction_id, user_id, item_id, item_category, price, quantity, total, currency, payment_type,
       instant AS created_at, 2025 AS processed_time_year, 11 AS processed_time_month, 19 AS processed_time_day
FROM judged_transaction_lines
WHERE is_valid
