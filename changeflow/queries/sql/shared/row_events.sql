-- Every known table's snapshot rows, and its records above the snapshot.
SELECT full_name, db_name, table_name, capture_run, row_id, snapshot_seq AS seq,
       true AS is_snapshot, false AS is_delete, 'read' AS op,
       epoch_us(snapshot_at) // 1000000 AS ts, make_timestamp(epoch_us(snapshot_at)) AS read_time,
       NULL AS before_image, row_image AS after_image
FROM snapshot_rows JOIN source_tables USING (db_name, table_name)
UNION ALL
SELECT full_name, db_name, table_name, capture_run, row_id, seq,
       false, is_delete, op, ts_sec, read_time, before_image, after_image
FROM sound_records JOIN source_tables USING (db_name, table_name)
WHERE seq > snapshot_seq
