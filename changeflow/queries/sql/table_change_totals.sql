SELECT table_name, count(*) AS n_messages,
       count(*) FILTER (op = 'c') AS n_creates, count(*) FILTER (op = 'u') AS n_updates,
       count(*) FILTER (op = 'd') AS n_deletes, count(*) FILTER (op = 'read') AS n_reads
FROM table_messages
GROUP BY ALL
