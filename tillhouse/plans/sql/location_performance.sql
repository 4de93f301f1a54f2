SELECT restaurant_name, coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue, count(*) AS orders
FROM guest_orders JOIN restaurants USING (restaurant_id)
WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name
