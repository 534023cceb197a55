WITH records (dataset, dialect, file_path, user_id, is_valid) AS (
    SELECT 'users_sample', 'comma', file_path, user_id, is_valid FROM judged_user_lines
    UNION ALL SELECT 'users_sample', 'tab', file_path, user_id, is_valid FROM judged_user_tab_lines
    UNION ALL SELECT 'transactions_sample', 'comma', file_path, user_id, is_valid FROM judged_transaction_lines
    UNION ALL SELECT 'transactions_sample', 'tab', file_path, user_id, is_valid FROM judged_tab_lines
), files AS (
    SELECT dataset, file_path, if(bool_or(line_no = 1 AND starts_with(line_text, chr(9))), 'tab', 'comma') AS dialect,
           if(dialect = 'comma' AND timezone('UTC', max(landed_at)) < TIMESTAMP '2025-11-18', 1, 2) AS run_no
    FROM (
        SELECT 'users_sample' AS dataset, * FROM user_csv_lines
        UNION ALL SELECT 'transactions_sample', * FROM transaction_csv_lines
    )
    GROUP BY dataset, file_path
)
SELECT dataset, file_path, dialect, run_no, count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (NOT is_valid) AS invalid_rows, count(DISTINCT user_id) FILTER (is_valid) AS user_count
FROM records
JOIN files USING (dataset, file_path, dialect)
GROUP BY ALL
