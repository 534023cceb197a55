SELECT table_name,
       year(run_date)::INTEGER AS processed_time_year,
       month(run_date)::INTEGER AS processed_time_month,
       day(run_date)::INTEGER AS processed_time_day,
       count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, run_date FROM valid_users
    UNION ALL
    SELECT 'transactions', run_date FROM judged_transactions WHERE is_valid
    UNION ALL
    SELECT 'clickstreams', run_date FROM valid_clicks
)
GROUP BY ALL
