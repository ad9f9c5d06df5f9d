SELECT db_name, table_name, op, count(*) AS n_messages,
       count(*) FILTER (n_before = 0) AS n_no_before,
       count(*) FILTER (n_after = 0) AS n_no_after,
       count(*) FILTER (ts IS NULL) AS n_no_ts,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM captured_envelopes
GROUP BY ALL
