SELECT i.item_selection_id, i.order_id, o.location_id, i.business_date, o.order_source,
       coalesce(d.menu_item_name, 'Unknown Item') AS menu_item_name, d.menu_group, i.qty,
       i.net_price
FROM stored_items i
JOIN stored_orders o ON o.order_id = i.order_id
LEFT JOIN newest_dishes d ON d.menu_item_id = i.menu_item_id
