SELECT id AS user_id, name AS user_name FROM current_members
