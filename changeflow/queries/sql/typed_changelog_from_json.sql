WITH sides AS (
  SELECT log_file, log_pos, log_row, op, unnest(['-', '+']) AS sign, unnest([old_row, new_row]) AS r
  FROM first_lines
  WHERE db_name = 'store' AND table_name = 'baskets'
), typed AS (
  SELECT *, (r ->> '$.id')::BIGINT AS id
  FROM sides
  WHERE json_type(r, '$.id') LIKE '%BIGINT' AND (op = 'u' OR (op = 'd') = (sign = '-'))
)
SELECT log_file, log_pos, log_row,
       sign || CASE WHEN op = 'u' AND min(id) OVER w = max(id) OVER w THEN 'U'
                    WHEN sign = '-' THEN 'D' ELSE 'I' END AS row_kind,
       id,
       if(json_type(r, '$.user_id') LIKE '%BIGINT', r ->> '$.user_id', NULL)::BIGINT AS user_id,
       if(json_type(r, '$.status') = 'VARCHAR', r ->> '$.status', NULL) AS status,
       try_cast((r -> '$.amount')::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM typed
WINDOW w AS (PARTITION BY log_file, log_pos, log_row)
