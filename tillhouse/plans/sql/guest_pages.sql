WITH favorites AS (
    SELECT customer_id, list(item_name ORDER BY times DESC, item_name)[:3] AS top_items
    FROM (SELECT customer_id, item_name, count(*) AS times
          FROM (SELECT customer_id, unnest(item_names) AS item_name FROM guest_orders)
          WHERE item_name IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
), histories AS (
    SELECT customer_id, list(guest_order_id ORDER BY order_date, guest_order_id)[:4] AS activity,
           sum(points) - last(points ORDER BY order_date, guest_order_id) AS earlier_points
    FROM (SELECT *, floor(coalesce(amount, 0))::BIGINT AS points FROM guest_orders)
    GROUP BY customer_id
), reach AS (
    SELECT customer_id, first(channel ORDER BY opened DESC, sent DESC, channel) AS top_channel,
           sum(opened) / sum(sent) AS open_rate
    FROM (SELECT customer_id, channel, count(*) AS sent,
                 count(*) FILTER (status = 'OPENED') AS opened
          FROM (SELECT DISTINCT * FROM campaign_messages) WHERE channel IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
), credit AS (
    SELECT customer_id, sum(amount) AS spend, avg(waited) AS avg_days_to_purchase
    FROM (SELECT customer_id, guest_order_id, amount, min(order_date - sent_date) AS waited
          FROM guest_orders JOIN campaign_messages USING (customer_id)
          WHERE campaign IS NOT NULL AND status = 'OPENED'
            AND order_date - sent_date BETWEEN 0 AND 7
          GROUP BY ALL)
    GROUP BY customer_id
)
SELECT customer_id, concat(first_name, ' ', last_name) AS full_name,
       restaurant_name AS home_restaurant, orders, lifetime_spend,
       (DATE '2025-04-01' - last_order)::INT AS days_since_last,
       coalesce(top_items, []) AS top_items, coalesce(activity, []) AS activity,
       (coalesce(loyalty_points, 0) - earlier_points)::BIGINT AS last_balance, top_channel,
       open_rate, coalesce(spend, 0)::DECIMAL(22,2) AS attributed_spend, avg_days_to_purchase
FROM guest_profiles JOIN guest_totals USING (customer_id)
LEFT JOIN restaurants USING (restaurant_id)
LEFT JOIN favorites USING (customer_id) LEFT JOIN histories USING (customer_id)
LEFT JOIN reach USING (customer_id) LEFT JOIN credit USING (customer_id)
