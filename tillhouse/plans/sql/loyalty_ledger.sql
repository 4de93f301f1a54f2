SELECT customer_id, entry_no, guest_order_id, order_date, restaurant_name, points,
       (today + points - sum(points) OVER (PARTITION BY customer_id ORDER BY entry_no))::BIGINT
           AS balance
FROM (SELECT o.customer_id, guest_order_id, order_date, restaurant_name,
             floor(coalesce(amount, 0))::BIGINT AS points, coalesce(loyalty_points, 0) AS today,
             row_number() OVER (PARTITION BY o.customer_id
                                ORDER BY order_date NULLS LAST, guest_order_id)::INT AS entry_no
      FROM guest_orders o JOIN guest_profiles g ON g.customer_id = o.customer_id
      LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id)
