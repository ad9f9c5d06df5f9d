WITH valid AS (
  SELECT *, db_name || '.' || table_name AS full_name FROM judged_lines WHERE reason IS NULL
), gone AS (
  SELECT row_id AS user_id
  FROM valid
  WHERE full_name = 'store.users'
  QUALIFY op = 'd' AND row_number() OVER (
    PARTITION BY row_id ORDER BY log_file DESC, log_pos DESC, log_row DESC, line_id) = 1
), mentions AS (
  SELECT line_id, row_id AS user_id FROM valid WHERE full_name = 'store.users'
  UNION ALL
  SELECT line_id, try_cast(side ->> '$.user_id' AS BIGINT)
  FROM (SELECT line_id, unnest([old_row, new_row]) AS side FROM valid WHERE full_name = 'store.baskets')
  WHERE json_type(side, '$.user_id') LIKE '%BIGINT'
), flagged AS (
  SELECT *, line_id IN (SELECT line_id FROM mentions JOIN gone USING (user_id)) AS erased FROM valid
)
SELECT line_id, erased,
       len([name FOR name IN list_concat(json_keys(old_row), json_keys(new_row))
            IF name = 'id' OR NOT erased])::INT AS n_fields,
       if(erased, NULL, payload) AS kept_payload
FROM flagged
