SELECT landed_at::DATE AS landing_date, user_id, count(*) AS clicks,
       (sum(count(*)) OVER (PARTITION BY landing_date))::BIGINT AS day_clicks
FROM valid_clicks
GROUP BY landing_date, user_id
