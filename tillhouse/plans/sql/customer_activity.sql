SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, guest_order_id
                         )::INT AS order_no,
       guest_order_id, order_type, format('${:,.2f}', amount) AS amount_text,
       strftime(order_date, '%b %-d, %Y') AS long_date
FROM guest_orders SEMI JOIN guest_profiles USING (customer_id)
QUALIFY order_no <= 4
