WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM basket_items
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS basket_count,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT (user_id, instant)) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b USING (user_id, instant)
WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count(*) >= 2
