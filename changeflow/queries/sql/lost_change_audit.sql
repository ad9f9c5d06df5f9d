WITH paired AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(op) OVER w AS prev_op, lag(after_image) OVER w AS prev_image
  FROM sound_records
  WHERE write_op IS NOT NULL
  WINDOW w AS (PARTITION BY db_name, table_name, row_id ORDER BY seq)
), mismatched AS (
  SELECT DISTINCT seq, true AS differs
  FROM (SELECT seq, unnest([prev_image, before_image]) AS image FROM paired)
  JOIN image_fields USING (image)
  GROUP BY seq, name
  HAVING count(DISTINCT [as_text]) > 1
)
SELECT seq, db_name, table_name, row_id, prev_seq,
       CASE WHEN op = 'c' THEN if(prev_op = 'd', NULL, 'create_on_live')
            WHEN prev_op = 'd' THEN 'change_on_deleted'
            WHEN differs THEN 'image_mismatch'
       END AS finding
FROM paired LEFT JOIN mismatched USING (seq)
WHERE prev_seq IS NOT NULL AND finding IS NOT NULL
