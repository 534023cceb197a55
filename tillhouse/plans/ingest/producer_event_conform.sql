SELECT sequence_number, event_id, user_id, page, action, instant AS ts,
       CASE WHEN (document ->> 'ts') IS NOT NULL THEN 'ts'
            WHEN (document ->> 'timestamp') IS NOT NULL THEN 'timestamp' END AS time_field,
       is_valid
FROM judged_payloads
