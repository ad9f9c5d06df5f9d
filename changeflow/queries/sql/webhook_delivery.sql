SELECT line_id, row_id,
       CASE WHEN row_id % 17 = 0 THEN 'timeout' WHEN row_id % 10 = 0 THEN 'refused' ELSE 'delivered' END AS outcome,
       CASE outcome WHEN 'refused' THEN 500 WHEN 'delivered' THEN 200 END AS status
FROM first_lines
WHERE op <> 'd'
