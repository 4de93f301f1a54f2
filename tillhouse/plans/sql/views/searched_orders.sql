SELECT * FROM order_rows
WHERE len([label FOR label IN [server_name, dining_option, order_source]
           IF regexp_matches(label, '^[g-k]|carry out|scan$', 'i')]) > 0
