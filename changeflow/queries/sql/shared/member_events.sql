SELECT (SELECT snapshot_seq FROM members_snapshot) AS seq,
       (SELECT snapshot_at FROM members_snapshot) AS changed_at,
       id, name, false AS removed
FROM members
UNION ALL
SELECT * FROM member_effects WHERE seq > (SELECT snapshot_seq FROM members_snapshot)
