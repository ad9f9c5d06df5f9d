SELECT row_id, capture_run, i.*
FROM current_rows LEFT JOIN plan_images i ON image = after_image
WHERE full_name = 'plan.tasks'
