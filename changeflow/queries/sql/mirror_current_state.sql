SELECT db_name, table_name, row_id, seq AS last_seq, after_image AS row_image FROM current_rows
