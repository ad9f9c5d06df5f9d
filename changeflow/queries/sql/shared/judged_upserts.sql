SELECT *,
       if(json_type(k, '$.user_id') LIKE '%BIGINT', try_cast(k ->> '$.user_id' AS BIGINT), NULL) AS user_id,
       if(json_type(v, '$.user_name') = 'VARCHAR', v ->> '$.user_name', NULL) AS user_name,
       user_id IS NOT NULL AND (msg_value IS NULL OR json_type(v) IS NOT DISTINCT FROM 'OBJECT') AS usable
FROM (
  SELECT *, if(json_valid(msg_key), msg_key, NULL) AS k, if(json_valid(msg_value), msg_value, NULL) AS v
  FROM upsert_records
)
