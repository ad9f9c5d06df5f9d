WITH examined AS (
  SELECT db_name, table_name, seq, image, seq = max(seq) OVER (PARTITION BY db_name, table_name) AS is_latest
  FROM sound_records JOIN readable_images ON image = after_image
), seen AS (
  SELECT db_name, table_name, key AS column_name,
         CASE WHEN type = 'VARCHAR' THEN 'string'
              WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
              ELSE lower(type)
         END AS json_type,
         count(*) AS n_records, min(seq) AS first_seq, max(seq) AS last_seq, bool_or(is_latest) AS is_latest
  FROM examined, json_each(image)
  GROUP BY ALL
)
SELECT db_name, table_name, column_name AS field_name, json_type, n_records, first_seq, last_seq,
       upper(sql_type) AS declared_type,
       bool_or(is_latest) OVER (PARTITION BY db_name, table_name, column_name) AS in_latest
FROM seen LEFT JOIN source_columns USING (db_name, table_name, column_name)
