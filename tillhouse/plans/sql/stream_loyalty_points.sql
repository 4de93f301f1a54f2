SELECT customer_id, count(*) AS orders, sum(floor(coalesce(amount, 0)))::BIGINT AS points_earned,
       greatest(points_earned // 100, 0) AS rewards, max(order_date) AS last_order
FROM (SELECT DISTINCT * FROM guest_orders)
WHERE customer_id IN (SELECT customer_id FROM guest_profiles WHERE loyalty_status = 'active')
GROUP BY customer_id
