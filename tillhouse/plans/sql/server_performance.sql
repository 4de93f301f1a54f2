SELECT location_id, server_name, coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue,
       count(amount) AS orders,
       row_number() OVER (PARTITION BY location_id ORDER BY revenue DESC, server_name)::INT
           AS server_rank
FROM order_rows WHERE server_name IS NOT NULL
GROUP BY location_id, server_name
