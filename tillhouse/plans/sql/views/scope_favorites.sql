SELECT scope, item_name, count(*) AS times_ordered,
       row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, item_name)::INT AS item_rank
FROM (SELECT scope, unnest(item_names) AS item_name FROM scoped_orders)
WHERE item_name IS NOT NULL
GROUP BY scope, item_name
QUALIFY item_rank <= 5
