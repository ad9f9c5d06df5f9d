WITH copies AS (
  SELECT user_id AS id, count(*) AS n, any_value(user_name) AS copied_name FROM member_replica GROUP BY ALL
), unapplied AS (
  SELECT unnest([before_id, after_id]) AS touched
  FROM member_changes
  WHERE coalesce(seq > (SELECT max(applied_seq) FROM member_replica), true)
)
SELECT id AS user_id,
       CASE WHEN n > 1 THEN 'repeated'
            WHEN n IS NULL THEN 'missing'
            WHEN s.id IS NULL THEN 'extra'
            WHEN name IS DISTINCT FROM copied_name THEN 'different'
       END AS finding,
       coalesce(n, 0) AS n_replica_rows, name AS source_name,
       EXISTS (SELECT 1 FROM unapplied WHERE touched = coalesce(s.id, copies.id)) AS pending
FROM current_members s FULL JOIN copies USING (id)
WHERE finding IS NOT NULL
