WITH outcomes AS (
    SELECT 'users_sample' AS dataset, [user_id IS NOT NULL, age > 0, length(signup_date) = 10] AS met
    FROM raw_users
    UNION ALL
    SELECT 'transactions_sample', [price > 0, quantity > 0, abs(total - price * quantity) <= 0.05 * total]
    FROM raw_transactions
    UNION ALL
    SELECT 'clickstream', [event_id IS NOT NULL, user_id IS NOT NULL, length(ts) >= 20]
    FROM raw_clickstream
), rules (dataset, place, rule_name) AS (
    VALUES ('users_sample', 1, 'user_id'), ('users_sample', 2, 'age'), ('users_sample', 3, 'signup_date'),
           ('transactions_sample', 1, 'price'), ('transactions_sample', 2, 'quantity'),
           ('transactions_sample', 3, 'total'),
           ('clickstream', 1, 'event_id'), ('clickstream', 2, 'user_id'), ('clickstream', 3, 'ts')
)
SELECT dataset, rule_name,
       count(met) FILTER (met[place]) AS passed_rows,
       count(met) FILTER (NOT met[place]) AS failed_rows,
       count(met) FILTER (met[place] IS NULL) AS undecided_rows,
       count(met) FILTER (met[place] IS NOT TRUE AND len(list_filter(met, lambda x: x)) = 2) AS sole_cause_rows
FROM rules
LEFT JOIN outcomes USING (dataset)
GROUP BY ALL
