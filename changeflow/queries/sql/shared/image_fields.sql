-- The fields of the flat images, cut out as text because DuckDB would round long decimals.
SELECT image, name ->> '$' AS name, raw,
       regexp_full_match(raw, '-?\d+') AS is_integer,
       CASE WHEN raw = 'null' THEN NULL
            WHEN raw[1] = '"' THEN raw ->> '$'
            WHEN contains(raw, '.') THEN rtrim(rtrim(raw, '0'), '.')
            ELSE raw
       END AS as_text,
       if(raw[1] = '"', as_text, NULL) AS as_string,
       if(is_integer, try_cast(raw AS BIGINT), NULL) AS as_integer
FROM (
  SELECT image,
         unnest(regexp_extract_all(image, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)', 1)) AS name,
         unnest(regexp_extract_all(image, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)', 2)) AS raw
  FROM readable_images
)
