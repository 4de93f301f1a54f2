SELECT scope, revenue, orders, if(orders = 0, 0, revenue::DOUBLE / orders) AS avg_order_value, tips,
       if(orders = 0, 0, tip_percents / orders) AS avg_tip_percent, customers, loyalty_members
FROM scope_totals
