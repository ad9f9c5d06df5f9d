-- The fields of tasks and projects, for each image.
SELECT image,
       max(as_integer) FILTER (name = 'project_id') AS project_id,
       max(as_integer) FILTER (name = 'parent_id') AS parent_id,
       max(as_string) FILTER (name = 'title') AS title,
       max(as_string) FILTER (name = 'status') AS status,
       max(as_string) FILTER (name = 'stage') AS stage,
       max(raw) FILTER (name = 'cost') AS cost,
       max(as_integer) FILTER (name = 'due_on') AS due_on,
       max(as_integer) FILTER (name = 'updated_at') AS updated_at,
       max(as_text) FILTER (name = 'priority') AS priority
FROM image_fields
GROUP BY image
