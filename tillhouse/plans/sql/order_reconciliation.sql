SELECT order_id, location_id, business_date, coalesce(lines, 0)::DECIMAL(22,2) AS item_net,
       coalesce(taken, 0)::DECIMAL(22,2) AS paid, (amount - item_net)::DECIMAL(22,2) AS item_gap,
       (total - paid)::DECIMAL(22,2) AS payment_gap
FROM stored_orders
LEFT JOIN (SELECT order_id, sum(net_price) AS lines FROM stored_items
           WHERE voided IS NOT TRUE GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, sum(total) AS taken FROM stored_payments
           WHERE status IS NULL OR status NOT IN ('DENIED', 'VOIDED')
           GROUP BY order_id) USING (order_id)
WHERE item_gap IS DISTINCT FROM 0 OR payment_gap IS DISTINCT FROM 0
