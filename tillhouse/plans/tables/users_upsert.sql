SELECT user_id, signup_date, country, age, signup_channel, landed_at, first_landed_at
FROM current_users
JOIN (SELECT user_id, min(landed_at) AS first_landed_at FROM valid_users GROUP BY user_id) USING (user_id)
