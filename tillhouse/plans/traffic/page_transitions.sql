WITH moves AS (
    SELECT page_path AS from_path,
           CASE WHEN lead(instant) OVER in_order <= instant + INTERVAL 30 MINUTE
                THEN lead(page_path) OVER in_order END AS to_path
    FROM timed_clicks
    WHERE page IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant, page_path)
)
SELECT from_path, to_path, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM moves
GROUP BY from_path, to_path
