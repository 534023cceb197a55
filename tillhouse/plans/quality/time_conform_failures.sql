SELECT column_name, regexp_replace(written, '[0-9]', '9', 'g') AS shape, count(*) AS row_count, min(written) AS example
FROM (
    SELECT 'signup_date' AS column_name, signup_date AS written FROM valid_users WHERE signed_up IS NULL
    UNION ALL
    SELECT 'created_at', created_at FROM judged_transactions WHERE is_valid AND instant IS NULL
    UNION ALL
    SELECT 'ts', ts FROM valid_clicks WHERE instant IS NULL
)
GROUP BY ALL
