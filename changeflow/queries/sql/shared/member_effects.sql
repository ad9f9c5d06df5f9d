-- Each change removes its old id and then sets its new one; the set wins if they are the same.
SELECT *
FROM (
  SELECT seq, changed_at, before_id AS id, NULL AS name, true AS removed
  FROM member_changes WHERE op IN ('u', 'd')
  UNION
  SELECT seq, changed_at, after_id, after_name, false
  FROM member_changes WHERE op IN ('c', 'u')
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq, id ORDER BY removed) = 1
