SELECT db_name, table_name, seq, row_id, op, ts, n_after::INT AS n_after, updated_at
FROM captured_envelopes
