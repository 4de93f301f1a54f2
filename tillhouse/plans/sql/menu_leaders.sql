SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY sum(qty) DESC NULLS LAST,
                          sum(net_price) DESC NULLS LAST, menu_item_name)::INT AS item_rank,
       menu_item_name, sum(qty)::DECIMAL(20,2) AS qty_sold, sum(net_price)::DECIMAL(22,2) AS sales
FROM dish_sales WHERE business_date >= '2025-03-25'
GROUP BY location_id, menu_item_name
QUALIFY item_rank <= 5
