SELECT DISTINCT seq, op,
       before_id, if(before_id IS NULL, NULL, before_name) AS before_name,
       after_id, if(after_id IS NULL, NULL, after_name) AS after_name,
       epoch_us(changed_at) // 1000 AS source_ts_ms, epoch_us(read_at) // 1000 AS ts_ms
FROM member_changes
