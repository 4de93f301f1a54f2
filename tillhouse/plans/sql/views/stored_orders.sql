SELECT * FROM order_rows
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
