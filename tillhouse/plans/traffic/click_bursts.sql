WITH minutes AS (
    SELECT user_id, instant,
           count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(instant) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS in_minute
    FROM (SELECT DISTINCT event_id, user_id, page, action, ts, instant FROM timed_clicks)
)
SELECT user_id, count(*) AS click_count, max(in_minute) AS peak_clicks,
       first(instant ORDER BY in_minute DESC, instant) AS peak_start, max(in_minute) >= 10 AS suspect
FROM minutes
GROUP BY user_id
