SELECT location_id, menu_item_id, min(business_date) >= '2025-01-01' AS inserted
FROM item_selections WHERE menu_item_id IS NOT NULL
GROUP BY location_id, menu_item_id
