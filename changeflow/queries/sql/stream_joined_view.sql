SELECT t.row_id, t.status, t.project_id, p.row_id IS NOT NULL AS has_project,
       p.title AS project_title, p.stage AS project_stage
FROM current_tasks t LEFT JOIN current_projects p ON p.row_id = t.project_id
