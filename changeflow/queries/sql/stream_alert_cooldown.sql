-- Step from each sent alert to the first candidate at least ten minutes later.
WITH RECURSIVE candidates AS (
  SELECT line_id, row_id, arrived_at,
         row_number() OVER (PARTITION BY row_id ORDER BY arrived_at, line_id) AS turn
  FROM first_lines
  WHERE db_name = 'store' AND table_name = 'users' AND op <> 'd' AND row_id IS NOT NULL
), successors AS MATERIALIZED (
  SELECT c.row_id, c.turn, later.turn AS next_turn
  FROM candidates c
  ASOF JOIN (SELECT row_id, arrived_at, min(turn) AS turn FROM candidates GROUP BY ALL) later
    ON later.row_id = c.row_id AND c.arrived_at + INTERVAL 10 MINUTE <= later.arrived_at
), sent AS (
  SELECT row_id, turn, 0::BIGINT AS n_held FROM candidates WHERE turn = 1
  UNION ALL
  SELECT row_id, next_turn, next_turn - turn - 1 FROM sent JOIN successors USING (row_id, turn)
)
SELECT line_id, row_id, arrived_at, n_held FROM sent JOIN candidates USING (row_id, turn)
