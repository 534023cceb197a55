SELECT transaction_id, user_id, item_id, item_category, price, quantity, total, currency, payment_type, created_at,
       landed_at
FROM sales
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY landed_at DESC, total DESC, quantity DESC, price DESC, created_at DESC NULLS LAST,
             user_id DESC NULLS LAST, item_id DESC NULLS LAST, item_category DESC NULLS LAST,
             currency DESC NULLS LAST, payment_type DESC NULLS LAST
) = 1
