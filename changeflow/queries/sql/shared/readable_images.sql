SELECT image
FROM (
  SELECT before_image AS image FROM change_records
  UNION SELECT after_image FROM change_records
  UNION SELECT row_image FROM snapshot_rows
)
WHERE json_type(if(json_valid(image), image, NULL)) = 'OBJECT'
