SELECT log_file, log_pos, log_row, line_id, db_name, table_name, op FROM new_lines
