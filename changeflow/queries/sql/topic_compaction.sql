SELECT partition_no, msg_offset, user_id, msg_key, msg_value
FROM last_upserts
WHERE msg_value IS NOT NULL OR sent_at >= (SELECT max(sent_at) FROM upsert_records) - INTERVAL 24 HOUR
