SELECT db_name, table_name, read_time::DATE AS read_day, count(*) AS n_changes,
       sum(n_delivered - 1)::BIGINT AS n_copies, count(*) FILTER (overtaken) AS n_overtaken,
       count(*) FILTER (lag_ms > 60000) AS n_late, max(lag_ms) AS max_lag_ms
FROM (
  SELECT *, read_time > min(read_time) OVER (PARTITION BY db_name, table_name, row_id ORDER BY seq DESC) AS overtaken
  FROM sound_records
)
GROUP BY ALL
