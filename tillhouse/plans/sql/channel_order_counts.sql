SELECT scope, order_type, count(*) AS orders FROM scoped_orders GROUP BY ALL
