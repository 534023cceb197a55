SELECT hour(instant)::INTEGER AS activity_hour, count(*) AS event_count
FROM judged_payloads
WHERE is_valid
GROUP BY activity_hour
ORDER BY event_count DESC
