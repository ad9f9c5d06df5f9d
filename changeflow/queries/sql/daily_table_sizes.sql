WITH calendar AS (
  SELECT full_name, db_name, table_name,
         unnest(generate_series(make_timestamp(epoch_us(snapshot_at))::DATE, DATE '2024-11-10', INTERVAL 1 DAY))::DATE AS size_day
  FROM source_tables WHERE capture_run IS NOT NULL
), states AS (
  SELECT full_name, size_day, row_id, NOT arg_max(is_delete, seq) AS present
  FROM calendar JOIN row_events USING (full_name)
  WHERE is_snapshot OR read_time::DATE <= size_day
  GROUP BY ALL
), sizes AS (
  SELECT db_name, table_name, size_day, count(*) FILTER (present) AS n_rows
  FROM calendar LEFT JOIN states USING (full_name, size_day)
  GROUP BY ALL
)
SELECT db_name, table_name, size_day, n_rows,
       n_rows - coalesce(lag(n_rows) OVER (PARTITION BY db_name, table_name ORDER BY size_day), n_start, 0) AS growth
FROM sizes
LEFT JOIN (SELECT db_name, table_name, count(*) AS n_start FROM snapshot_rows GROUP BY ALL) USING (db_name, table_name)
