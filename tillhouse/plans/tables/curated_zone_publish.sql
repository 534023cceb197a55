SELECT 'peak_hour_activity' AS mart, hour(instant)::VARCHAR AS label, count(*)::DOUBLE AS metric
FROM valid_clicks
GROUP BY label
UNION ALL
SELECT 'revenue_by_country', country, sum(total)
FROM sales
JOIN valid_users USING (user_id)
GROUP BY country
