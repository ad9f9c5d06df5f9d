WITH paired AS (
  SELECT *, NOT lag(removed, 1, true) OVER w AS was_present, lag(name) OVER w AS old_name
  FROM member_events
  WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, id AS user_id, if(removed, '-D', '-U') AS row_kind, old_name AS user_name
FROM paired WHERE was_present
UNION ALL
SELECT seq, id, if(was_present, '+U', '+I'), name
FROM paired WHERE NOT removed
