SELECT id, name
FROM member_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AND NOT removed
