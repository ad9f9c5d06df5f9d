SELECT id, name, seq AS last_seq
FROM member_events
WHERE seq = (SELECT snapshot_seq FROM members_snapshot)
   OR seq <= (SELECT max(seq) FROM member_changes WHERE changed_at < TIMESTAMPTZ '2024-11-05 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AND NOT removed
