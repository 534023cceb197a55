WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(signed_up))::DATE AS cohort_week FROM valid_users GROUP BY user_id)
)
SELECT cohort_week, ((instant::DATE - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM timed_clicks
JOIN members USING (user_id)
WHERE instant::DATE >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
