SELECT location_id, business_date, check_id, order_id, order_number AS check_number, tab_name,
       dining_option
FROM item_rows WHERE check_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY location_id, business_date, check_id)
