SELECT coalesce(m.id, user_id) AS id,
       CASE WHEN user_id IS NULL THEN 'c' WHEN m.id IS NULL THEN 'd' ELSE 'u' END AS op,
       user_name AS before_name, name AS after_name
FROM members m FULL JOIN replica_by_key ON m.id = user_id
WHERE m.id IS NULL OR user_id IS NULL OR name IS DISTINCT FROM user_name
