SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, item_name)::INT
           AS item_rank,
       item_name, count(*) AS times_ordered
FROM (SELECT customer_id, unnest(item_names) AS item_name FROM guest_orders)
SEMI JOIN guest_profiles USING (customer_id)
WHERE item_name IS NOT NULL GROUP BY customer_id, item_name
QUALIFY item_rank <= 3
