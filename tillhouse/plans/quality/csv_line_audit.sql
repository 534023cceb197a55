WITH lines AS (
    SELECT 'users_sample' AS dataset, 'user_id,signup_date,country,age,signup_channel' AS header, *
    FROM user_csv_lines
    UNION ALL
    SELECT 'transactions_sample',
           'transaction_id,user_id,item_id,item_category,price,quantity,total,currency,payment_type,created_at', *
    FROM transaction_csv_lines
), measured AS (
    SELECT *, regexp_matches(line_text, '\S') AS is_filled,
           len(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),')) - len(split(header, ',')) AS surplus
    FROM lines
)
SELECT dataset, file_path,
       count(*) FILTER (line_no <> 1 AND surplus = 0 AND line_text <> header) AS complete_lines,
       count(*) FILTER (line_no <> 1 AND surplus < 0 AND is_filled) AS short_lines,
       count(*) FILTER (line_no <> 1 AND surplus > 0) AS overlong_lines,
       count(*) FILTER (line_no <> 1 AND NOT is_filled) AS blank_lines,
       count(*) FILTER (line_no <> 1 AND line_text = header) AS repeated_headers,
       bool_or(line_no = 1 AND starts_with(line_text, chr(9))) AS is_tab_export
FROM measured
GROUP BY dataset, file_path
