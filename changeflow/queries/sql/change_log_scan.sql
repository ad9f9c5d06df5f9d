SELECT line_id, db_name, table_name, op, log_file, log_pos, log_row,
       make_timestamp(ts_ms * 1000) AS changed_at, row_id, old_row IS NOT NULL AS has_before
FROM judged_lines
WHERE reason IS NULL
