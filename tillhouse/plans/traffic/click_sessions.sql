WITH marked AS (
    SELECT *, coalesce(instant > lag(instant) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM timed_clicks
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER in_order)::INTEGER AS session_no,
           max(instant) FILTER (opens) OVER in_order AS session_start
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant)
)
SELECT user_id, session_no, session_start, max(instant) AS session_end, count(*) AS click_count,
       min(page) FILTER (instant = session_start) AS entry_page,
       coalesce(bool_or(action = 'purchase'), false) AS purchased
FROM numbered
GROUP BY user_id, session_no, session_start
