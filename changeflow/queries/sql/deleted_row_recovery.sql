WITH deleted AS (
  SELECT db_name, table_name, row_id, seq, ts_sec, b.image AS from_delete,
         last_value(a.image IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_log
  FROM sound_records
  LEFT JOIN readable_images b ON b.image = before_image
  LEFT JOIN readable_images a ON a.image = after_image
  WINDOW w AS (PARTITION BY db_name, table_name, row_id ORDER BY seq)
  QUALIFY lead(seq) OVER w IS NULL AND is_delete
)
SELECT db_name, table_name, row_id, seq AS deleted_seq, make_timestamp(ts_sec * 1000000) AS deleted_at,
       CASE WHEN from_delete IS NOT NULL THEN 'delete'
            WHEN from_log IS NOT NULL THEN 'log'
            WHEN image IS NOT NULL THEN 'snapshot'
            ELSE 'none'
       END AS image_source,
       coalesce(from_delete, from_log, image) AS row_image
FROM deleted
LEFT JOIN snapshot_rows s USING (db_name, table_name, row_id)
LEFT JOIN readable_images ON image = s.row_image
