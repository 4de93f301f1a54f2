SELECT * FROM cash_rows SEMI JOIN order_days USING (location_id, business_date)
WHERE cash_entry_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cash_entry_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
