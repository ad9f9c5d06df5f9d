SELECT db_name, table_name, count(*) AS n_written, count(*) AS n_distinct, count(*) AS n_counted,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM sound_records
GROUP BY ALL
