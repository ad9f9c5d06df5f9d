SELECT status, count(*) AS n_tasks,
       coalesce(sum(try_cast(cost AS DECIMAL(38, 2))), 0)::DECIMAL(38, 2) AS total_cost
FROM current_tasks
GROUP BY status
