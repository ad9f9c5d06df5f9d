SELECT doc_id, 'text' AS msgtype, text AS content, 'oncall,@all' AS mentions
FROM documents
WHERE text IS NOT NULL
