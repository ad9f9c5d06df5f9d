SELECT window_start, db_name, table_name, row_id, part,
       list(seq ORDER BY seq) AS seqs, list(op ORDER BY seq) AS ops
FROM (
  SELECT *, time_bucket(INTERVAL 1 DAY, read_time) AS window_start,
         (row_number() OVER (PARTITION BY window_start, db_name, table_name, row_id ORDER BY seq) - 1)
           // 20 AS part
  FROM sound_records
)
GROUP BY ALL
