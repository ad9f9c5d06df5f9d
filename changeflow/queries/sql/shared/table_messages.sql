SELECT make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       doc ->> '$.table' AS table_name,
       doc ->> '$.op' AS op,
       make_timestamp(1000000 * if(json_type(doc, '$.ts') LIKE '%BIGINT', doc ->> '$.ts', NULL)::BIGINT) AS ts
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM flat_messages)
WHERE json_type(doc, '$.table') = 'VARCHAR'
