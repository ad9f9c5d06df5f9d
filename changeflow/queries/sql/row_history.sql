SELECT db_name, table_name, row_id, seq AS from_seq, lead(seq) OVER w AS to_seq,
       count(*) FILTER (NOT is_delete) OVER w AS version_no,
       lead(is_delete, 1, false) OVER w AS ended_by_delete, after_image AS row_image
FROM row_events
WINDOW w AS (PARTITION BY db_name, table_name, row_id ORDER BY seq)
QUALIFY NOT is_delete
