SELECT db_name, table_name, row_id, seq, op, before_image, after_image
FROM row_events
WHERE capture_run <> 1
