SELECT event_id, user_id, page, action, instant AS ts
FROM valid_clicks
ORDER BY instant DESC NULLS LAST
