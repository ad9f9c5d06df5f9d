SELECT user_id, user_name, msg_offset FROM last_upserts WHERE msg_value IS NOT NULL
