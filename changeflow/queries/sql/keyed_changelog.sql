SELECT seq, 0 AS step, if(op = 'd' OR before_id <> after_id, '-D', '-U') AS row_kind,
       before_id AS user_id, before_name AS user_name
FROM member_changes WHERE op IN ('u', 'd') AND before_id IS NOT NULL
UNION
SELECT seq, 1, if(op = 'c' OR before_id <> after_id, '+I', '+U'), after_id, after_name
FROM member_changes WHERE op IN ('c', 'u') AND after_id IS NOT NULL
