-- Every 200-byte window of every text, in hexadecimal so that offsets count bytes.
WITH texts AS (
  SELECT row_number() OVER () AS n, doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
), bytes AS (
  SELECT n, unnest(range(length(digits) // 2)) AS place,
         unnest(regexp_extract_all(digits, '..')) AS byte
  FROM texts
), windows AS (
  SELECT n, unnest(range(length(digits) // 2 - 199)) AS place,
         unnest([hash(digits[2 * i + 1:2 * i + 400]) FOR i IN range(length(digits) // 2 - 199)]) AS w
  FROM texts
), repeated AS (
  SELECT n, place, true AS starts FROM windows QUALIFY count(*) OVER (PARTITION BY w) > 1
), marked AS (
  SELECT n, place, byte,
         count(starts) OVER (PARTITION BY n ORDER BY place ROWS 199 PRECEDING) > 0 AS removed
  FROM bytes LEFT JOIN repeated USING (n, place)
), runs AS (
  SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY n ORDER BY place) AS opens
  FROM marked
)
SELECT doc_id,
       count(byte) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
         AS kept_sha256
FROM texts LEFT JOIN runs USING (n)
GROUP BY n, doc_id
