SELECT customer_id, order_type, count(*) AS orders,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY customer_id))::INT AS share_percent
FROM guest_orders SEMI JOIN guest_profiles USING (customer_id)
GROUP BY customer_id, order_type
