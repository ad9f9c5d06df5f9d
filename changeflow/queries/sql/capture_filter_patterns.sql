SELECT 'all_plan' AS subscription, seq, db_name, table_name, row_id
FROM sound_records WHERE db_name = 'plan'
UNION ALL
SELECT 'tasks', seq, db_name, table_name, row_id
FROM sound_records WHERE (db_name LIKE 'plan%' OR db_name = 'audit') AND table_name = 'tasks'
UNION ALL
SELECT 'picked', seq, db_name, table_name, row_id
FROM sound_records WHERE db_name = 'plan' AND table_name LIKE 't%'
