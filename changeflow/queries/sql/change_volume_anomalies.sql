WITH counts AS (
  SELECT table_name, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n FROM table_messages GROUP BY ALL
), grid AS (
  SELECT table_name, unnest(range(TIMESTAMP '2024-10-21', TIMESTAMP '2024-11-11', INTERVAL 1 HOUR)) AS hour_start
  FROM (SELECT DISTINCT table_name FROM counts WHERE hour_start >= '2024-10-21' AND hour_start < '2024-11-04')
), hourly AS (
  SELECT table_name, hour_start, coalesce(n, 0) AS n_actual, hour_start < '2024-11-04' AS trains,
         hour(hour_start + INTERVAL 8 HOUR) + if(isodow(hour_start + INTERVAL 8 HOUR) > 5, 24, 0) AS slot
  FROM grid LEFT JOIN counts USING (table_name, hour_start)
), model AS (
  SELECT table_name, slot, median(n_actual::DOUBLE) AS expected, mad(n_actual::DOUBLE) AS deviation
  FROM hourly WHERE trains GROUP BY ALL
)
SELECT table_name, hour_start, n_actual, expected,
       (n_actual - expected) / greatest(1, sqrt(expected), deviation) AS score,
       CASE WHEN score > 5 THEN 'burst' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM hourly JOIN model USING (table_name, slot)
WHERE NOT trains
