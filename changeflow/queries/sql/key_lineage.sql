WITH RECURSIVE arrivals AS (
  SELECT DISTINCT seq, before_id, after_id, op = 'u' AS is_move
  FROM member_changes
  WHERE op = 'c' OR op = 'u' AND before_id <> after_id
), moves AS MATERIALIZED (
  SELECT m.*, if(a.is_move, a.seq, NULL) AS follows
  FROM arrivals m ASOF LEFT JOIN arrivals a ON a.after_id = m.before_id AND m.seq > a.seq
  WHERE m.is_move
), chains AS (
  SELECT seq, after_id AS new_id, before_id AS origin_id, seq AS origin_seq, 1::BIGINT AS n_moves
  FROM moves WHERE follows IS NULL
  UNION ALL
  SELECT m.seq, m.after_id, origin_id, origin_seq, n_moves + 1
  FROM moves m JOIN chains c ON m.follows = c.seq
)
SELECT * FROM chains
