WITH routes(route, pattern, mentions, started_at) AS (
  VALUES ('people', '.*[.]users|store[.]users.*', ['oncall', '@all'], TIMESTAMP '2024-10-28 12:00:00'),
         ('shop', 'store[.].*', ['sales'], TIMESTAMP '2024-11-04 02:00:00')
), starts AS (
  SELECT route, max((log_file, log_pos, log_row)) AS start_position
  FROM routes JOIN judged_lines ON reason IS NULL AND arrived_at < started_at
  GROUP BY route
)
SELECT route, line_id, db_name || '.' || table_name AS full_name, row_id,
       len(json_keys(json_merge_patch('{}', new_row)))::INT AS n_fields, mentions
FROM first_lines, routes LEFT JOIN starts USING (route)
WHERE op <> 'd' AND regexp_full_match(full_name, pattern)
  AND coalesce((log_file, log_pos, log_row) > start_position, true)
