SELECT scope,
       row_number() OVER (PARTITION BY scope ORDER BY order_date DESC NULLS LAST, guest_order_id
                         )::INT AS row_no,
       guest_order_id,
       if(g.customer_id IS NULL, 'N/A', concat(first_name, ' ', last_name)) AS customer_name,
       amount, server_name, order_date
FROM scoped_orders o LEFT JOIN guest_profiles g ON g.customer_id = o.customer_id
QUALIFY row_no <= 10
