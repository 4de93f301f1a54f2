SELECT * FROM shift_rows SEMI JOIN order_days USING (location_id, business_date)
WHERE employee_id IS NOT NULL AND employee_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY location_id DESC, business_date DESC, line_no) = 1
