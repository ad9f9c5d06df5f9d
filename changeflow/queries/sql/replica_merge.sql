WITH applied AS (
  SELECT id, name, seq, removed
  FROM (SELECT * FROM member_effects QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE NOT EXISTS (SELECT 1 FROM replica_by_key WHERE user_id = id AND applied_seq >= seq)
)
SELECT user_id, user_name, applied_seq FROM replica_by_key WHERE user_id NOT IN (SELECT id FROM applied)
UNION ALL
SELECT id, name, seq FROM applied WHERE NOT removed
