-- Every window of every item, joined with every run of as many words in every document.
WITH texts AS (
  SELECT row_number() OVER () AS n, id, is_item,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
  SELECT n, id, is_item, width, unnest(range(len(words) - width + 1)) AS place,
         unnest([array_to_string(words[i + 1:i + width], ' ')
                 FOR i IN range(len(words) - width + 1)]) AS phrase
  FROM texts, widths
  WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
  SELECT doc.n, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
  FROM runs AS doc JOIN runs AS item USING (phrase)
  WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (n)
WHERE NOT is_item
GROUP BY n, id
