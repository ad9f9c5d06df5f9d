SELECT seq, id AS user_id, removed AS is_tombstone, name AS user_name FROM member_effects
