WITH buyers AS (
    SELECT user_id, (DATE '2025-11-19' - max(instant)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, round(sum(total), 2) AS spend
    FROM timed_sales
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
