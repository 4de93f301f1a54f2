SELECT DISTINCT order_id, menu_item_id FROM item_rows
WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL AND voided IS NOT TRUE
