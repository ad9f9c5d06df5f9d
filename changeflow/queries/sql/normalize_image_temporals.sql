SELECT seq, side, name AS column_name, sql_type, value_text
FROM (SELECT *, unnest(['before', 'after']) AS side, unnest([before_image, after_image]) AS image
      FROM sound_records)
JOIN temporal_texts USING (db_name, table_name, image)
WHERE raw <> 'null'
