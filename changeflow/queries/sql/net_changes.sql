SELECT load_day, db_name, table_name, row_id,
       CASE WHEN existed AND remains THEN 'u' WHEN remains THEN 'c' ELSE 'd' END AS net_op,
       n_changes, last_seq,
       if(existed, first_before, NULL) AS before_image, if(remains, last_after, NULL) AS after_image
FROM (
  SELECT read_time::DATE AS load_day, db_name, table_name, row_id,
         first(op ORDER BY seq) <> 'c' AS existed, last(op ORDER BY seq) <> 'd' AS remains,
         first(before_image ORDER BY seq) AS first_before, last(after_image ORDER BY seq) AS last_after,
         count(*) AS n_changes, max(seq) AS last_seq
  FROM sound_records
  WHERE write_op IS NOT NULL
  GROUP BY ALL
)
WHERE existed OR remains
