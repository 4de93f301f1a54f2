SELECT * FROM item_rows SEMI JOIN order_days USING (location_id, business_date)
WHERE menu_item_id IS NOT NULL AND menu_item_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY menu_item_id ORDER BY location_id DESC, business_date DESC, line_no) = 1
