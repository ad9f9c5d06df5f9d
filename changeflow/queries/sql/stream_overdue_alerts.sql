WITH fresh AS (
  SELECT row_id, line_id, arrived_at,
         op <> 'd' AND (new_row -> '$.status')::VARCHAR IS NOT DISTINCT FROM '"new"' AS waits
  FROM first_lines
  WHERE db_name = 'store' AND table_name = 'baskets' AND row_id IS NOT NULL
  QUALIFY (log_file, log_pos, log_row)
    = max((log_file, log_pos, log_row)) OVER (PARTITION BY row_id ORDER BY arrived_at, line_id)
), turns AS (
  SELECT * FROM fresh
  QUALIFY waits <> lag(waits, 1, false) OVER (PARTITION BY row_id ORDER BY arrived_at, line_id)
)
SELECT line_id, row_id, arrived_at + INTERVAL 24 HOUR AS due_at,
       lead(arrived_at) OVER (PARTITION BY row_id ORDER BY arrived_at, line_id) AS ended_at
FROM turns
QUALIFY waits AND coalesce(ended_at >= due_at, true)
  AND due_at <= (SELECT max(arrived_at) FROM judged_lines)
