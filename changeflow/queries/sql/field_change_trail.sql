WITH sides AS (
  SELECT *, unnest([true, false]) AS is_old, unnest([before_image, after_image]) AS image
  FROM sound_records
  WHERE write_op = 'u'
    AND before_image IN (SELECT image FROM readable_images)
    AND after_image IN (SELECT image FROM readable_images)
)
SELECT seq, name AS field_name, db_name, table_name, row_id,
       max(as_text) FILTER (is_old) AS old_text, max(as_text) FILTER (NOT is_old) AS new_text
FROM sides JOIN image_fields USING (image)
GROUP BY ALL
HAVING old_text IS DISTINCT FROM new_text
