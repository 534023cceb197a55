WITH cells AS (
    SELECT 'raw_users' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM raw_users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM (
        SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR
        FROM (
            SELECT * REPLACE (if(price = 0, 0, price) AS price, if(total = 0, 0, total) AS total) FROM raw_transactions
        )
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_clickstream', *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at)) FROM raw_clickstream)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared (table_name, column_name) AS (
    SELECT 'raw_users', unnest(['user_id', 'signup_date', 'country', 'age', 'signup_channel'])
    UNION ALL
    SELECT 'raw_transactions', unnest(['transaction_id', 'user_id', 'item_id', 'item_category', 'price', 'quantity',
                                       'total', 'currency', 'payment_type', 'created_at'])
    UNION ALL
    SELECT 'raw_clickstream', unnest(['event_id', 'user_id', 'page', 'action', 'ts'])
)
SELECT table_name, column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_name NOT IN ('age', 'price', 'quantity', 'total')))::INTEGER AS max_length
FROM declared
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
