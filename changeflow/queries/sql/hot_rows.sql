SELECT db_name, table_name, (row_number() OVER (t ORDER BY n_changes DESC, row_id))::INT AS rank_no,
       row_id, n_changes, n_changes / sum(n_changes) OVER t AS share, image_bytes
FROM (
  SELECT db_name, table_name, row_id, count(*) AS n_changes,
         sum(strlen(concat(before_image, after_image)))::BIGINT AS image_bytes
  FROM sound_records
  GROUP BY ALL
)
WINDOW t AS (PARTITION BY db_name, table_name)
QUALIFY rank_no <= 10
