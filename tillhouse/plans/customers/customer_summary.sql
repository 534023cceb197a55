SELECT user_id, country, signup_channel,
       (SELECT count(*) FROM valid_clicks WHERE user_id = person.user_id) AS click_count,
       (SELECT count(*) FROM valid_clicks WHERE user_id = person.user_id AND action = 'add_to_cart') AS cart_count,
       (SELECT count(*) FROM sales WHERE user_id = person.user_id) AS transaction_count,
       (SELECT coalesce(sum(total), 0) FROM sales WHERE user_id = person.user_id) AS revenue,
       (SELECT item_category FROM sales WHERE user_id = person.user_id AND item_category IS NOT NULL
        GROUP BY item_category ORDER BY count(*) DESC, item_category LIMIT 1) AS top_category
FROM current_users AS person
