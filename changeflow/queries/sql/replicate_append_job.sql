SELECT (SELECT snapshot_seq FROM members_snapshot) AS seq, id AS user_id, name AS user_name
FROM members
UNION
SELECT seq, after_id, after_name
FROM member_changes
WHERE op = 'c' AND after_id IS NOT NULL AND seq > (SELECT snapshot_seq FROM members_snapshot)
