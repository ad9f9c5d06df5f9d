SELECT *
FROM judged_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY log_file, log_pos, log_row ORDER BY line_id) = 1
