SELECT row_id, project_id, parent_id, title, status, try_cast(cost AS DECIMAL(27, 6)) AS cost,
       DATE '1970-01-01' + if(due_on BETWEEN -719162 AND 2932896, due_on, NULL)::INT AS due_on,
       make_timestamp(if(updated_at BETWEEN -62135596800000000 AND 253402300799999999, updated_at, NULL)) AS updated_at,
       priority
FROM current_tasks
WHERE capture_run IS NOT NULL
