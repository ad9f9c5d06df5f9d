-- What the first capture run emits, with the number of fields left in each image.
WITH fields AS (
  SELECT e.full_name, e.row_id, e.seq, e.side, f.name,
         if(t.name IS NULL, f.as_text, t.value_text) AS shown
  FROM (SELECT *, unnest(['before', 'after']) AS side, unnest([before_image, after_image]) AS image
        FROM row_events) e
  JOIN image_fields f USING (image)
  LEFT JOIN temporal_texts t USING (db_name, table_name, image, name)
)
SELECT db_name, table_name, seq, row_id, op, ts,
       count(shown) FILTER (side = 'before') AS n_before,
       count(shown) FILTER (side = 'after') AS n_after,
       max(shown) FILTER (side = 'after' AND name = 'updated_at') AS updated_at
FROM row_events LEFT JOIN fields USING (full_name, row_id, seq)
WHERE capture_run = 1
GROUP BY ALL
