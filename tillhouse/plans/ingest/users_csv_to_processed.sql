SELECT user_id, signed_up AS signup_date, country, age, signup_channel,
       2025 AS processed_time_year, 11 AS processed_time_month, 19 AS processed_time_day
FROM judged_user_lines
WHERE is_valid
