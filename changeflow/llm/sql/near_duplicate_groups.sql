-- The overlap of every two documents that share a shingle, and all that each can reach by links.
WITH RECURSIVE texts AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), sets AS (
  SELECT doc_id,
         list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                        FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
  FROM texts
), postings AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM postings AS a JOIN postings AS b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS reach FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = reach
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reach) AS component_id,
       count(*) AS group_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
