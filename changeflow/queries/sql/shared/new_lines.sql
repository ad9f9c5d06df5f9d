-- The changes above the greatest position that had arrived when alerting began.
SELECT *
FROM first_lines
WHERE coalesce((log_file, log_pos, log_row) > (
        SELECT max((log_file, log_pos, log_row)) FROM judged_lines
        WHERE reason IS NULL AND arrived_at < TIMESTAMP '2024-10-28 12:00:00'), true)
