-- Link each statement to the first that touches the same row, and spread the least label.
WITH RECURSIVE numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY log_file, log_pos) AS n FROM first_lines
), touches AS (
  SELECT n, min(n) OVER (PARTITION BY db_name, table_name, r ->> '$.id') AS opener
  FROM (SELECT n, db_name, table_name, unnest([old_row, new_row]) AS r FROM numbered)
  WHERE json_type(r, '$.id') LIKE '%BIGINT'
), links AS (
  SELECT n AS a, opener AS b FROM touches UNION SELECT opener, n FROM touches
), spread (n, label) USING KEY (n) AS (
  SELECT DISTINCT n, n FROM numbered
  UNION ALL
  SELECT b, min(s.label)
  FROM spread s JOIN links ON a = s.n JOIN recurring.spread held ON held.n = b
  WHERE s.label < held.label
  GROUP BY b
)
SELECT log_file, log_pos, arg_min(log_file, n) OVER w AS group_file, arg_min(log_pos, n) OVER w AS group_pos,
       count(*) OVER w AS n_statements
FROM (SELECT DISTINCT n, log_file, log_pos FROM numbered) JOIN spread USING (n)
WINDOW w AS (PARTITION BY label)
