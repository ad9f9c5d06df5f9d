SELECT *
FROM judged_upserts
WHERE usable
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset DESC, partition_no DESC) = 1
