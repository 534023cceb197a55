SELECT item_category,
       (row_number() OVER (PARTITION BY item_category ORDER BY units DESC, item_id))::INTEGER AS item_rank,
       item_id, units, buyer_count, units / sum(units) OVER (PARTITION BY item_category) AS unit_share
FROM (
    SELECT item_category, item_id, sum(quantity)::BIGINT AS units, count(DISTINCT user_id) AS buyer_count
    FROM sales
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY item_rank <= 10
