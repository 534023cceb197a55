SELECT DISTINCT user_id, signup_date, country, age, signup_channel
FROM judged_users
WHERE NOT is_valid
