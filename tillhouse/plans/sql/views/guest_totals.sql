SELECT g.customer_id, count(guest_order_id) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS lifetime_spend,
       coalesce(sum(tip_percent), 0) AS tip_percents, min(order_date) AS first_order,
       max(order_date) AS last_order
FROM guest_profiles g LEFT JOIN guest_orders o ON o.customer_id = g.customer_id
GROUP BY g.customer_id
