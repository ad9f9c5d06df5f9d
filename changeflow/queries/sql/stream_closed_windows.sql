SELECT window_start, table_name,
       count(*) FILTER (arrived_at < closes_at) AS n_on_time,
       count(*) FILTER (arrived_at >= closes_at) AS n_late
FROM (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, window_start + INTERVAL 20 MINUTE AS closes_at
  FROM table_messages
)
WHERE epoch_us(closes_at) <= (SELECT epoch_us(max(arrived_at)) FROM flat_messages)
GROUP BY ALL
