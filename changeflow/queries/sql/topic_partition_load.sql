WITH per_key AS (
  SELECT partition_no, user_id, count(*) AS n, arg_max(msg_value IS NOT NULL, msg_offset) AS live
  FROM judged_upserts WHERE usable GROUP BY ALL
), key_totals AS (
  SELECT partition_no, count(*) AS n_keys, count(*) FILTER (live) AS n_live_keys,
         first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) AS top_records
  FROM per_key GROUP BY ALL
), record_totals AS (
  SELECT partition_no, count(*) AS n_records, count(*) FILTER (NOT usable) AS n_unusable,
         coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
         count(*) FILTER (usable AND msg_value IS NULL) AS n_tombstones
  FROM judged_upserts GROUP BY ALL
)
SELECT record_totals.*, coalesce(n_keys, 0) AS n_keys, coalesce(n_live_keys, 0) AS n_live_keys,
       top_user_id, coalesce(top_records, 0) AS top_records
FROM record_totals LEFT JOIN key_totals USING (partition_no)
