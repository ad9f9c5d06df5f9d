SELECT *,
       if(json_type(image, '$.id') LIKE '%BIGINT', try_cast(image ->> '$.id' AS BIGINT), NULL) AS row_id,
       CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
            WHEN db_name || table_name || log_file || log_pos || log_row IS NULL THEN 'bad_source'
            WHEN image IS NULL THEN 'no_image'
       END AS reason
FROM (
  SELECT line_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, doc,
         doc ->> '$.op' AS op,
         if(json_type(doc, '$.source.db') = 'VARCHAR', doc ->> '$.source.db', NULL) AS db_name,
         if(json_type(doc, '$.source.table') = 'VARCHAR', doc ->> '$.source.table', NULL) AS table_name,
         if(json_type(doc, '$.source.file') = 'VARCHAR', doc ->> '$.source.file', NULL) AS log_file,
         if(json_type(doc, '$.source.pos') LIKE '%BIGINT', doc ->> '$.source.pos', NULL)::BIGINT AS log_pos,
         if(json_type(doc, '$.source.row') LIKE '%BIGINT', doc ->> '$.source.row', NULL)::BIGINT AS log_row,
         if(json_type(doc, '$.source.ts_ms') LIKE '%BIGINT', doc ->> '$.source.ts_ms', NULL)::BIGINT AS ts_ms,
         if(json_type(doc, '$.before') = 'OBJECT', doc -> '$.before', NULL) AS old_row,
         if(json_type(doc, '$.after') = 'OBJECT', doc -> '$.after', NULL) AS new_row,
         if(op = 'd', old_row, new_row) AS image
  FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM envelope_lines)
)
