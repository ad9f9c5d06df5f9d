WITH paired AS (
  SELECT *, msg_value IS NOT NULL AS is_put,
         lag(msg_value) OVER w IS NOT NULL AS was_present, lag(user_name) OVER w AS old_name
  FROM judged_upserts
  WHERE usable
  WINDOW w AS (PARTITION BY user_id ORDER BY msg_offset, partition_no)
)
SELECT partition_no, msg_offset, if(is_put, '-U', '-D') AS row_kind, user_id, old_name AS user_name
FROM paired WHERE was_present
UNION ALL
SELECT partition_no, msg_offset, if(was_present, '+U', '+I'), user_id, user_name
FROM paired WHERE is_put
