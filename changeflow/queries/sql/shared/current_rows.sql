SELECT *
FROM row_events
QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_id ORDER BY seq DESC) = 1
    AND NOT is_delete
