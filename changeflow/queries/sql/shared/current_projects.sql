SELECT row_id, title, stage
FROM current_rows LEFT JOIN plan_images ON image = after_image
WHERE full_name = 'plan.projects'
