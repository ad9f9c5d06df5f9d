SELECT window_start, table_name, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_messages
FROM (
  SELECT table_name,
         time_bucket(INTERVAL 5 SECOND, arrived_at) - to_seconds(5 * unnest(range(60))) AS window_start
  FROM table_messages
)
GROUP BY ALL
