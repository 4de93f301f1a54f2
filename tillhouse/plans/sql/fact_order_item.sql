SELECT item_selection_id, order_id, check_id, menu_item_id::VARCHAR AS menu_item_id, menu_item_name,
       sales_category, gross_price, discount, net_price, qty, tax, voided,
       is_deferred AS "deferred", tax_exempt, tax_mode, dining_option_tax, location_id,
       business_date
FROM stored_items
