WITH days AS (
    SELECT dataset, run_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM (
        SELECT 'users_sample' AS dataset, run_date, is_valid FROM judged_users
        UNION ALL
        SELECT 'transactions_sample', run_date, is_valid FROM judged_transactions
        UNION ALL
        SELECT 'clickstream', run_date, is_valid FROM judged_clicks
    )
    GROUP BY ALL
), rates AS (
    SELECT *, invalid_rows / row_count AS reject_rate,
           (SELECT sum(earlier.invalid_rows) / sum(earlier.row_count)
            FROM days AS earlier
            WHERE earlier.dataset = today.dataset
              AND today.run_date - earlier.run_date BETWEEN 1 AND 7) AS baseline_rate
    FROM days AS today
)
SELECT *, coalesce(reject_rate > 2 * baseline_rate, false) AS alert
FROM rates
