SELECT *
FROM routed_records
WHERE db_name IS NOT NULL AND row_id IS NOT NULL AND op_name IS NOT NULL
