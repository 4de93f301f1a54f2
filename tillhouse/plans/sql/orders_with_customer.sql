SELECT guest_order_id,
       if(g.customer_id IS NULL, 'N/A', concat(first_name, ' ', last_name)) AS customer_name,
       amount, server_name, order_date
FROM guest_orders o LEFT JOIN guest_profiles g ON g.customer_id = o.customer_id
