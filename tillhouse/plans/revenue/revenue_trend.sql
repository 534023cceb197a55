WITH days AS (
    SELECT currency, instant::DATE AS sale_date, sum(total) AS revenue FROM timed_sales GROUP BY ALL
)
SELECT today.currency, today.sale_date,
       sum(other.revenue) FILTER (other.sale_date = today.sale_date) AS revenue,
       sum(other.revenue) FILTER (other.sale_date > today.sale_date - 7) AS revenue_7d,
       sum(other.revenue) AS running_revenue,
       sum(other.revenue) FILTER (other.sale_date = today.sale_date - 7) AS week_ago_revenue
FROM days AS today
JOIN days AS other ON other.currency IS NOT DISTINCT FROM today.currency AND other.sale_date <= today.sale_date
GROUP BY ALL
