WITH emitted AS (
  SELECT full_name, seq, is_snapshot,
         if(capture_run = 1 AND (is_snapshot OR read_time < TIMESTAMP '2024-11-04 02:00:00'), 1, 2) AS run_no
  FROM row_events
), listed AS (
  SELECT *, unnest(generate_series(capture_run, 2))::INT AS run_no
  FROM source_tables WHERE capture_run IN (1, 2)
)
SELECT run_no, db_name, table_name,
       count(*) FILTER (is_snapshot) AS n_snapshot,
       count(*) FILTER (NOT is_snapshot) AS n_changes,
       min(seq) FILTER (NOT is_snapshot) AS min_seq,
       max(seq) FILTER (NOT is_snapshot) AS max_seq
FROM listed LEFT JOIN emitted USING (full_name, run_no)
GROUP BY ALL
