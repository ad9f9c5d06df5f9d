SELECT line_id, reason, payload FROM judged_lines WHERE reason IS NOT NULL
