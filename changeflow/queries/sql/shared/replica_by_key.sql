SELECT *
FROM member_replica
QUALIFY row_number() OVER (
  PARTITION BY user_id ORDER BY applied_seq DESC NULLS LAST, user_name DESC NULLS LAST
) = 1
