SELECT * FROM payment_rows SEMI JOIN order_days USING (location_id, business_date)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
