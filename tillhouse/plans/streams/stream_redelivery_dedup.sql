SELECT DISTINCT event_id, user_id, page, action, ts
FROM valid_clicks
