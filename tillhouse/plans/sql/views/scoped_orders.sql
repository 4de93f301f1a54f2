SELECT 'all' AS scope, * FROM guest_orders
UNION ALL
SELECT restaurant_id::VARCHAR, * FROM guest_orders SEMI JOIN restaurants USING (restaurant_id)
