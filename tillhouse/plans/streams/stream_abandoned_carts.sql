SELECT DISTINCT user_id, instant AS added_at, instant + INTERVAL 30 MINUTE AS due_at
FROM timed_clicks AS addition
WHERE action = 'add_to_cart' AND NOT EXISTS (
    SELECT 1
    FROM timed_clicks AS later
    WHERE later.user_id = addition.user_id AND later.action = 'purchase'
      AND later.instant > addition.instant AND later.instant <= addition.instant + INTERVAL 30 MINUTE
)
