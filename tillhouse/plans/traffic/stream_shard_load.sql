WITH routed AS (
    SELECT *, (('0x' || md5(partition_key)[1])::INTEGER // 4)::INTEGER AS shard FROM stream_records
)
SELECT shard, count(payload) AS record_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT partition_key) AS key_count, coalesce(max(of_key), 0) / count(*) AS top_key_share,
       coalesce(max(in_minute), 0) AS peak_minute_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY partition_key) AS of_key,
           count(*) OVER (PARTITION BY shard, date_trunc('minute', timezone('UTC', arrived_at))) AS in_minute
    FROM routed
)
RIGHT JOIN (SELECT range::INTEGER AS shard FROM range(4)) USING (shard)
GROUP BY shard
