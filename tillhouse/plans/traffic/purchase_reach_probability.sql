WITH RECURSIVE linked AS (
    SELECT page_path, action, lead(page_path) OVER in_order AS next_path, lead(action) OVER in_order AS next_action,
           lead(instant) OVER in_order <= instant + INTERVAL 30 MINUTE AS stays
    FROM timed_clicks
    WHERE page IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant, page_path, action NULLS FIRST)
), moves AS (
    SELECT page_path, CASE WHEN stays THEN next_path END AS to_path,
           coalesce(stays AND next_action = 'purchase', false) AS succeeds, count(*) AS made
    FROM linked
    WHERE action IS DISTINCT FROM 'purchase'
    GROUP BY ALL
), chances (step, page_path, move_count, probability) AS (
    SELECT 1, page_path, sum(made)::BIGINT, sum(made * succeeds::INTEGER) / sum(made) FROM moves GROUP BY page_path
    UNION ALL
    SELECT here.step + 1, here.page_path, here.move_count,
           sum(made * if(succeeds, 1, coalesce(there.probability, 0))) / here.move_count
    FROM chances AS here
    JOIN moves ON moves.page_path = here.page_path
    LEFT JOIN chances AS there ON there.page_path = moves.to_path
    WHERE here.step < 20
    GROUP BY here.step, here.page_path, here.move_count
)
SELECT page_path, move_count, probability
FROM chances
WHERE step = 20
