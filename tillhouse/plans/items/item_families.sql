WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM basket_items
), links AS (
    SELECT a.item_id AS one, b.item_id AS other
    FROM members AS a
    JOIN members AS b USING (user_id, instant)
    GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
    HAVING count(*) >= 2 AND 10 * count(*) >= greatest(a.baskets, b.baskets)
), kin (item_id, relative) AS (
    SELECT DISTINCT item_id, item_id FROM members
    UNION
    SELECT item_id, other FROM kin JOIN links ON relative = one
)
SELECT item_id, min(relative) AS family_id, count(*) AS family_size
FROM kin
GROUP BY item_id
