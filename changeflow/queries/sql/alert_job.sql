SELECT line_id, row_id,
       if(json_type(new_row, '$.nick') = 'VARCHAR', new_row ->> '$.nick', NULL) AS nick,
       len(json_keys(json_merge_patch('{}', new_row)))::INT AS n_fields, 200 AS status
FROM new_lines
WHERE db_name = 'store' AND table_name = 'users' AND op <> 'd'
