SELECT seq, db_name, table_name, op,
       CASE WHEN db_name IS NULL THEN 'bad_topic'
            WHEN full_name IS NULL THEN 'unknown_table'
            WHEN row_id IS NULL THEN 'no_key'
            WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'read') THEN 'bad_op'
            WHEN op <> 'd' AND a.image IS NULL OR op IN ('u', 'd') AND b.image IS NULL THEN 'bad_image'
            ELSE 'ok'
       END AS status
FROM routed_records
LEFT JOIN source_tables USING (db_name, table_name)
LEFT JOIN readable_images b ON b.image = before_image
LEFT JOIN readable_images a ON a.image = after_image
