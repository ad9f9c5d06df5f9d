WITH busy AS (
  SELECT table_name, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS w, count(*) AS n
  FROM table_messages GROUP BY ALL
), grid AS (
  SELECT table_name, unnest(generate_series(min(w), (SELECT max(w) FROM busy), INTERVAL 10 MINUTE)) AS w
  FROM busy GROUP BY table_name
), runs AS (
  SELECT *, count(n) OVER (PARTITION BY table_name ORDER BY w) AS run
  FROM grid
  LEFT JOIN busy USING (table_name, w)
  LEFT JOIN (SELECT w, sum(n) AS n_all FROM busy GROUP BY w) USING (w)
)
SELECT table_name, min(w) AS silent_from, max(w) + INTERVAL 10 MINUTE AS silent_until,
       count(*) AS n_windows, coalesce(sum(n_all), 0)::BIGINT AS n_other
FROM runs
WHERE n IS NULL
GROUP BY table_name, run
HAVING count(*) >= 6
