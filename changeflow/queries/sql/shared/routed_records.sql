-- Each record once, with its table, its operation and how often it was delivered.
SELECT * EXCLUDE (routable),
       if(routable, split_part(topic, '.', 2), NULL) AS db_name,
       if(routable, split_part(topic, '.', 3), NULL) AS table_name,
       CASE WHEN lower(op_name) IN ('create', 'insert') THEN 'c'
            WHEN lower(op_name) = 'update' THEN 'u'
            WHEN lower(op_name) = 'delete' THEN 'd'
       END AS write_op,
       coalesce(write_op, lower(op_name)) AS op,
       lower(op_name) = 'delete' AS is_delete,
       make_timestamp(epoch_us(read_at)) AS read_time,
       epoch_us(read_at) // 1000 - 1000 * ts_sec AS lag_ms
FROM (
  SELECT *, split_part(topic, '.', 2) <> '' AND split_part(topic, '.', 3) <> '' AS routable,
         count(*) AS n_delivered
  FROM change_records
  GROUP BY ALL
)
