WITH lags AS (
    SELECT landed_at::DATE AS landing_date, instant::DATE AS click_date,
           epoch_us(landed_at) - epoch_us(instant) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::BIGINT AS waited
    FROM timed_clicks
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY landing_date ORDER BY waited) AS reached,
           count(*) OVER (PARTITION BY landing_date) AS day_clicks
    FROM lags
)
SELECT landing_date, count(*) AS click_count,
       min(waited) FILTER (100 * reached >= 50 * day_clicks) AS lag_p50,
       min(waited) FILTER (100 * reached >= 99 * day_clicks) AS lag_p99,
       max(waited) AS lag_max,
       count(*) FILTER (click_date < landing_date) AS earlier_day_clicks,
       count(*) FILTER (waited < 0) AS future_clicks
FROM ranked
GROUP BY landing_date
