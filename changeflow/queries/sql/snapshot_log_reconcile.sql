WITH covered AS (
  SELECT db_name, table_name, row_id, seq, is_delete, after_image
  FROM sound_records JOIN source_tables USING (db_name, table_name)
  WHERE seq <= snapshot_seq
  QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_id ORDER BY seq DESC) = 1
), contents AS (
  SELECT image, list([name, as_text] ORDER BY name) FILTER (as_text IS NOT NULL) AS fields
  FROM readable_images LEFT JOIN image_fields USING (image)
  GROUP BY image
)
SELECT db_name, table_name, row_id, seq AS last_seq,
       CASE WHEN is_delete THEN if(row_image IS NULL, 'match', 'unexpected')
            WHEN row_image IS NULL THEN 'missing'
            WHEN a.image IS NULL OR b.image IS NULL THEN 'unreadable'
            WHEN a.fields IS DISTINCT FROM b.fields THEN 'different'
            ELSE 'match'
       END AS verdict
FROM covered
LEFT JOIN snapshot_rows USING (db_name, table_name, row_id)
LEFT JOIN contents a ON a.image = after_image
LEFT JOIN contents b ON b.image = row_image
