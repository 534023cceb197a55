WITH keyed AS (
    SELECT landed_at, document, unnest(list_distinct(json_keys(document))) AS key_name
    FROM (SELECT landed_at, CASE WHEN json_valid(line_text) THEN line_text END AS document FROM click_json_lines)
)
SELECT key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_kind,
       count(*) AS line_count,
       timezone('UTC', min(landed_at)) AS first_seen,
       timezone('UTC', max(landed_at)) AS last_seen,
       key_name IN ('event_id', 'user_id', 'page', 'action', 'ts') AS declared
FROM (SELECT *, json_type(document, '/' || replace(replace(key_name, '~', '~0'), '/', '~1')) AS kind FROM keyed)
GROUP BY key_name, value_kind
