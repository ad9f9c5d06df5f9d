WITH writes AS (
  SELECT *, max(seq) OVER (PARTITION BY row_id) AS newest
  FROM sound_records
  WHERE db_name = 'plan' AND table_name = 'tasks' AND write_op IS NOT NULL
), incident AS (
  SELECT row_id, first(op ORDER BY seq) <> 'c' AS existed, last(op ORDER BY seq) <> 'd' AS remains,
         first(before_image ORDER BY seq) AS first_before,
         count(*) AS n_undone, max(newest) > max(seq) AS changed_since
  FROM writes
  WHERE ts_sec >= epoch(TIMESTAMP '2024-11-06 02:00:00') AND ts_sec < epoch(TIMESTAMP '2024-11-06 02:30:00')
  GROUP BY row_id
)
SELECT row_id, CASE WHEN existed AND remains THEN 'u' WHEN existed THEN 'c' ELSE 'd' END AS undo_op,
       n_undone, changed_since, if(existed, first_before, NULL) AS restore_image
FROM incident
WHERE existed OR remains
