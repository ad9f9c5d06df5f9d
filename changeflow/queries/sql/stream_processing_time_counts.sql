SELECT table_name, count(*) AS n_messages FROM table_messages GROUP BY ALL
