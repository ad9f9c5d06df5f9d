SELECT window_start, table_name,
       format('[{}-{}]', window_start + INTERVAL 8 HOUR, window_start + INTERVAL 490 MINUTE) AS label,
       count(*) AS n_changes
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, read_time) AS window_start FROM row_events)
WHERE capture_run = 1
GROUP BY ALL
