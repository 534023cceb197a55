WITH marked AS (
    SELECT user_id, instant, coalesce(instant > lag(instant) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM judged_payloads
    WHERE is_valid AND instant IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant)
)
SELECT user_id, session_start, max(instant) AS session_end, count(*) AS click_count
FROM (SELECT *, max(instant) FILTER (opens) OVER (PARTITION BY user_id ORDER BY instant) AS session_start FROM marked)
GROUP BY ALL
