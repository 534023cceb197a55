WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
-- Words per unit of weight, raised again and again by what the sources above their cap cannot take.
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1,
           (1.5 * sum(source_size) - sum(if(weight * level > 2 * source_size, 2 * source_size, 0)))::DOUBLE
               / sum(if(weight * level > 2 * source_size, 0, weight))
    FROM levels, sources GROUP BY step, level HAVING step < count(*))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
