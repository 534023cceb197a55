SELECT hour(instant)::INTEGER AS activity_hour, count(*) AS event_count
FROM valid_clicks
GROUP BY activity_hour
ORDER BY event_count DESC
