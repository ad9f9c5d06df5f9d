WITH events AS (
  SELECT row_id, seq, ts_sec, is_delete,
         if(NOT is_delete AND json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status
  FROM (SELECT *, if(json_valid(after_image), after_image, NULL) AS doc FROM sound_records)
  WHERE db_name = 'plan' AND table_name = 'tasks' AND (is_delete OR json_type(doc) = 'OBJECT')
), firsts AS (
  SELECT * FROM events
  WINDOW w AS (PARTITION BY row_id ORDER BY seq)
  QUALIFY is_delete OR lag(is_delete, 1, true) OVER w OR status IS DISTINCT FROM lag(status) OVER w
), stays AS (
  SELECT *,
         CASE lead(is_delete) OVER w WHEN true THEN 'deleted' WHEN false THEN 'moved' ELSE 'open' END
           AS outcome,
         lead(status) OVER w AS next_status,
         lead(ts_sec) OVER w - ts_sec AS lasted
  FROM firsts
  WINDOW w AS (PARTITION BY row_id ORDER BY seq)
)
SELECT status, outcome, next_status, count(*) AS n_stays, count(DISTINCT row_id) AS n_rows,
       count(lasted) AS n_timed, avg(if(lasted < 0, 0, lasted)) AS mean_seconds,
       max(if(lasted < 0, 0, lasted)) AS max_seconds
FROM stays
WHERE NOT is_delete
GROUP BY ALL
