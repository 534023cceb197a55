SELECT sequence_number, partition_key, payload, timezone('UTC', arrived_at)::DATE AS landing_date
FROM stream_records
