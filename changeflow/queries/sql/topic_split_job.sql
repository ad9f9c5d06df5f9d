WITH rules(db_name, table_name, target, is_upsert, fields) AS (
  VALUES ('depot', 'scans', 'fact_scans', false, ['gate', 'ok']),
         ('depot', 'parcels', 'fact_parcels', false, ['stage', 'weight']),
         ('depot_old', 'parcels', 'fact_parcels', false, ['stage', 'weight']),
         ('depot', 'routes', 'dim_routes', true, ['title', 'stops']),
         ('depot', 'desks', 'dim_desks', true, ['table', 'clerk'])
), messages AS (
  SELECT msg_id, doc ->> '$.database' AS db_name, doc ->> '$.table' AS table_name,
         doc ->> '$.op' AS op, json_extract(doc, if(op = 'd', '$.before', '$.after')) AS image
  FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM flat_messages)
)
SELECT target, msg_id, db_name, op, (image ->> '$.id')::BIGINT AS row_id,
       [if(json_type(image, '$.' || field) = 'DOUBLE',
           regexp_replace(image ->> field, '\.0$', ''), image ->> field) FOR field IN fields]
         AS field_texts
FROM messages JOIN rules USING (db_name, table_name)
WHERE op IN ('c', 'u', 'd', 'read') AND json_type(image, '$.id') LIKE '%BIGINT'
QUALIFY NOT is_upsert OR op <> 'd' AND msg_id = max(msg_id) OVER (PARTITION BY target, row_id)
