SELECT db_name, table_name,
       coalesce(make_timestamp(ts_sec * 1000000), read_time)::DATE AS change_day,
       count(*) AS n_changes, count(DISTINCT row_id) AS n_rows, min(seq) AS min_seq, max(seq) AS max_seq
FROM sound_records
GROUP BY ALL
