SELECT log_file, log_pos, log_row, line_id, op, payload FROM first_lines
