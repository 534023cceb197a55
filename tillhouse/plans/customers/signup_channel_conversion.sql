SELECT signup_channel, age // 10 * 10 AS age_band, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (total IS NOT NULL) AS buyer_count, buyer_count / user_count AS conversion,
       coalesce(sum(total), 0) AS revenue
FROM current_users
LEFT JOIN sales USING (user_id)
GROUP BY signup_channel, age_band
