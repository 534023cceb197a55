SELECT grain, period_start, action, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
           unnest([instant::DATE, date_trunc('week', instant)::DATE, NULL]) AS period_start
    FROM timed_clicks
)
GROUP BY ALL
