SELECT menu_item_id::VARCHAR AS menu_item_id, NULL::VARCHAR AS sku, NULL::VARCHAR AS plu,
       menu_item_name, menu_group, menu_subgroup, menu_name, sales_category, true AS is_active,
       NULL::DATE AS effective_from, NULL::DATE AS effective_to
FROM newest_dishes
