-- What each image field becomes if its table declares it as a date or time.
SELECT db_name, table_name, image, name, raw, upper(sql_type) AS sql_type,
       CASE
         WHEN NOT is_integer THEN as_text
         WHEN upper(sql_type) = 'DATE' AND as_integer BETWEEN -719162 AND 2932896
           THEN (DATE '1970-01-01' + as_integer::INT)::VARCHAR
         WHEN upper(sql_type) = 'TIME' AND as_integer BETWEEN 0 AND 86399999999
           THEN make_timestamp(as_integer)::TIME::VARCHAR
         WHEN upper(sql_type) = 'DATETIME' AND as_integer BETWEEN -62135596800000000 AND 253402300799999999
           THEN make_timestamp(as_integer)::VARCHAR
         WHEN upper(sql_type) = 'TIMESTAMP' AND as_integer BETWEEN -62135625943000000 AND 253402271999999999
           THEN timezone('Asia/Shanghai', make_timestamptz(as_integer))::VARCHAR
       END AS value_text
FROM image_fields JOIN source_columns ON column_name = name
WHERE upper(sql_type) IN ('DATE', 'TIME', 'DATETIME', 'TIMESTAMP')
