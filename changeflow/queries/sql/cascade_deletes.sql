WITH RECURSIVE judged AS (
  SELECT t.row_id, t.parent_id,
         CASE WHEN t.project_id IS NOT NULL AND p.row_id IS NULL THEN 'project'
              WHEN t.parent_id IS NOT NULL AND up.row_id IS NULL THEN 'parent'
         END AS cause
  FROM current_tasks t
  LEFT JOIN current_projects p ON p.row_id = t.project_id
  LEFT JOIN current_tasks up ON up.row_id = t.parent_id
), doomed AS (
  SELECT row_id, row_id AS root_id, 0::BIGINT AS depth, cause FROM judged WHERE cause IS NOT NULL
  UNION ALL
  SELECT j.row_id, root_id, depth + 1, d.cause
  FROM judged j JOIN doomed d ON j.parent_id = d.row_id
  WHERE j.cause IS NULL
)
SELECT * FROM doomed
