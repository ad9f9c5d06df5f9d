SELECT window_start, db_name, table_name, row_id,
       format('窗口[ {},{} ) ', window_start + INTERVAL 8 HOUR, window_start + INTERVAL 490 MINUTE) AS label,
       list(seq ORDER BY seq) AS seqs, list(op ORDER BY seq) AS ops
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, read_time) AS window_start FROM sound_records)
GROUP BY ALL
