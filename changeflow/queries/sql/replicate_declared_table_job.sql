WITH sides AS (
  SELECT log_file, log_pos, log_row, op, unnest([false, true]) AS puts, unnest([old_row, new_row]) AS r
  FROM first_lines
  WHERE db_name = 'store' AND table_name = 'baskets'
), alive AS (
  SELECT r, r ->> '$.updated_at' AS updated
  FROM sides
  WHERE json_type(r, '$.id') LIKE '%BIGINT' AND json_type(r, '$.status') = 'VARCHAR'
    AND (op = 'u' OR (op <> 'd') = puts)
  QUALIFY puts AND row_number() OVER (
    PARTITION BY r ->> '$.id', r ->> '$.status'
    ORDER BY log_file DESC, log_pos DESC, log_row DESC, puts DESC) = 1
)
SELECT (r ->> '$.id')::BIGINT AS seq,
       if(json_type(r, '$.user_id') LIKE '%BIGINT', r ->> '$.user_id', NULL)::BIGINT AS batch,
       r ->> '$.status' AS op,
       try_cast((r -> '$.amount')::VARCHAR AS DECIMAL(18, 2)) AS step,
       if(regexp_full_match(updated, '\d{4}-\d\d-\d\dT[\d:.]{8,}(Z|[+-][\d:]+)'),
          make_timestamp(epoch_us(try_cast(updated AS TIMESTAMPTZ))), NULL) AS sent_at
FROM alive
