WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM basket_items WHERE instant < TIMESTAMP '2025-11-05'
), owned AS (
    SELECT DISTINCT user_id, item_id FROM history
), rules AS (
    SELECT given.item_id AS given_id, other.item_id, count(*) / (given.baskets + 5) AS confidence
    FROM history AS given
    JOIN history AS other USING (user_id, instant)
    GROUP BY given.item_id, other.item_id, given.baskets
    HAVING count(*) >= 2 AND confidence >= 0.02
), popular AS (
    SELECT item_id, count(*) / (SELECT count(DISTINCT user_id) FROM owned) AS popularity FROM owned GROUP BY item_id
), evidence (user_id, item_id, weight) AS (
    SELECT user_id, rules.item_id, confidence FROM owned JOIN rules ON given_id = owned.item_id
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT user_id) FROM owned)), item_id, popularity FROM popular
)
SELECT user_id, item_id, sum(weight) AS score
FROM evidence
ANTI JOIN owned USING (user_id, item_id)
GROUP BY ALL
