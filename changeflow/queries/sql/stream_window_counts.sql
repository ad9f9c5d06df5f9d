SELECT window_start, table_name, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_messages
FROM (
  SELECT table_name, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
  FROM table_messages
  WHERE ts IS NOT NULL
)
GROUP BY ALL
