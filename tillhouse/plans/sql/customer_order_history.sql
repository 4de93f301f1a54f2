SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, guest_order_id
                         )::INT AS order_no,
       guest_order_id, order_type, address, server_name, amount, tip_percent, order_date,
       strftime(order_date, '%-m/%-d/%Y') AS short_date,
       strftime(order_date, '%b %-d, %Y') AS long_date, order_no <= 4 AS in_activity
FROM guest_orders LEFT JOIN restaurants USING (restaurant_id)
WHERE customer_id IN (SELECT customer_id FROM guest_profiles)
