WITH tasks AS (
  SELECT seq, row_id, project_id
  FROM row_events LEFT JOIN plan_images ON image = if(is_delete, before_image, after_image)
  WHERE full_name = 'plan.tasks' AND NOT is_snapshot
), versions AS (
  SELECT seq, row_id, is_snapshot, is_delete, title, stage
  FROM row_events LEFT JOIN plan_images ON image = after_image
  WHERE full_name = 'plan.projects'
)
SELECT t.seq, t.row_id, t.project_id, if(is_delete, NULL, v.seq) AS project_seq,
       if(is_delete, NULL, title) AS project_title, if(is_delete, NULL, stage) AS project_stage
FROM tasks t LEFT JOIN versions v ON v.row_id = t.project_id AND (v.is_snapshot OR v.seq < t.seq)
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY v.seq DESC) = 1
