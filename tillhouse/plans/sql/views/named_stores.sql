SELECT location_id, location_name FROM order_rows
WHERE location_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY business_date DESC, line_no) = 1
