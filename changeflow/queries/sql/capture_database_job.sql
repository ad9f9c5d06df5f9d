WITH rendered AS (
  SELECT *,
         [if(regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]{8,}(Z|[+-][\d:]+)'),
             coalesce(timezone('Asia/Shanghai', try_cast(t AS TIMESTAMPTZ))::VARCHAR, t), t)
          FOR t IN [old_row ->> '$.updated_at', new_row ->> '$.updated_at']] AS updated
  FROM first_lines
  WHERE db_name IN ('store', 'audit')
)
SELECT line_id, db_name, table_name,
       CASE db_name || '.' || table_name
         WHEN 'store.users' THEN [image ->> '$.email']
         WHEN 'store.baskets' THEN [image ->> '$.user_id', image ->> '$.id']
         ELSE []
       END AS row_key,
       if(op = 'r', 'read', op) AS op, ts_ms // 1000 AS ts,
       updated[1] AS before_updated, updated[2] AS after_updated,
       len(json_keys(json_merge_patch('{}', coalesce(new_row, '{}'))))::INT AS n_after
FROM rendered
