SELECT window_start, table_name,
       format('[{}-{}]',
              date_trunc('second', window_start + INTERVAL 8 HOUR),
              date_trunc('second', window_start + INTERVAL 8 HOUR + INTERVAL 10 MILLISECOND)) AS label,
       count(*) AS n_changes
FROM (SELECT *, time_bucket(INTERVAL 10 MILLISECOND, read_time) AS window_start FROM sound_records)
GROUP BY ALL
