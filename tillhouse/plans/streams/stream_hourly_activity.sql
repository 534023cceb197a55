SELECT date_trunc('hour', instant) AS hour_start, action, count(*) AS event_count
FROM timed_clicks
GROUP BY ALL
