SELECT customer_id, orders, lifetime_spend,
       if(orders = 0, 0, lifetime_spend::DOUBLE / orders) AS avg_spend,
       if(orders = 0, 0, tip_percents / orders) AS avg_tip_percent, first_order, last_order,
       (DATE '2025-04-01' - last_order)::INT AS days_since_last,
       floor((DATE '2025-04-01' - first_order) / 30)::INT AS months_since_first
FROM guest_totals
