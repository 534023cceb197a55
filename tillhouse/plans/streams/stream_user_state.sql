SELECT partition_key, count(*) AS record_count, count(*) FILTER (is_valid) AS valid_count,
       max(sequence_number) FILTER (is_valid) AS last_sequence_number,
       last(page ORDER BY sequence_number) FILTER (is_valid) AS last_page,
       last(action ORDER BY sequence_number) FILTER (is_valid) AS last_action
FROM judged_payloads
GROUP BY partition_key
