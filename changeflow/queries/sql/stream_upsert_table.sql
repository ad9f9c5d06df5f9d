SELECT user_id, user_name, msg_value IS NULL AS is_deleted, msg_offset FROM last_upserts
