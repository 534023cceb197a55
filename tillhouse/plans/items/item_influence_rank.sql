WITH RECURSIVE bought AS (
    SELECT DISTINCT 'user ' || user_id AS buyer, 'item ' || item_id AS item
    FROM sales
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS nodes
    FROM (SELECT buyer AS node, item AS neighbour FROM bought UNION ALL SELECT item, buyer FROM bought)
), scores (step, node, score) AS (
    SELECT DISTINCT 0, node, 1 / nodes FROM edges
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores
    JOIN edges USING (node)
    WHERE step < 10
    GROUP BY step, neighbour, nodes
)
SELECT DISTINCT node[6:] AS item_id, degree AS buyer_count, score
FROM scores
JOIN edges USING (node)
WHERE step = 10 AND node LIKE 'item %'
