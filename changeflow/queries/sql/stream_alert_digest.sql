SELECT *,
       format('[{}-{}] {}.{} changes={} rows={}', window_start + INTERVAL 8 HOUR,
              window_start + INTERVAL 490 MINUTE, db_name, table_name, n_changes, n_rows) AS content
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS window_start, db_name, table_name,
         count(*) AS n_changes, count(DISTINCT row_id) AS n_rows
  FROM first_lines
  GROUP BY ALL
)
