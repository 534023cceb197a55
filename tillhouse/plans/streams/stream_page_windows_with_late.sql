SELECT window_start, page_path, count(*) AS click_count
FROM (
    SELECT page_path, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, instant) AS half_hour FROM timed_clicks)
    WHERE landed_at <= instant + INTERVAL 10 MINUTE
)
GROUP BY ALL
