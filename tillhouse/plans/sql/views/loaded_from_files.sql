-- Every key of the twelve tables, with the store-day and the measure of its winning row.
SELECT * FROM (
    SELECT location_id, business_date, line_no, 'fact_order' AS table_name, order_id::VARCHAR AS id,
           amount::DECIMAL(22,2) AS measure FROM file_orders
    UNION ALL SELECT location_id, business_date, line_no, 'dim_location', location_id, NULL
    FROM file_orders WHERE location_name IS NOT NULL
    UNION ALL SELECT location_id, business_date, line_no, 'dim_revenue_center',
           location_id || ':' || coalesce(revenue_center, 'Unspecified'), NULL FROM file_orders
    UNION ALL SELECT location_id, business_date, line_no, 'fact_payment', payment_id, amount
    FROM file_payments
    UNION ALL SELECT location_id, business_date, 0, 'fact_check', check_id, sum(amount)
    FROM (FROM file_payments UNION ALL BY NAME FROM file_items)
    GROUP BY location_id, business_date, check_id
    UNION ALL SELECT location_id, business_date, line_no, 'fact_order_item', item_selection_id,
           net_price FROM file_items
    UNION ALL SELECT location_id, business_date, line_no, 'dim_menu_item', menu_item_id, NULL
    FROM file_items WHERE menu_item_name IS NOT NULL
    UNION ALL SELECT location_id, business_date, line_no, 'fact_order_item_modifier',
           modifier_selection_id, net_price FROM file_modifiers
    UNION ALL SELECT location_id, business_date, line_no, 'dim_modifier', modifier_id, NULL
    FROM file_modifiers WHERE modifier_name IS NOT NULL
    UNION ALL SELECT location_id, business_date, line_no, 'fact_cash_drawer', @id(cell['Entry Id']),
           @money(cell['Amount']) FROM file_records WHERE kind = 'CashEntries'
    UNION ALL SELECT location_id, business_date, line_no, 'fact_time_entry', @id(cell['Id']),
           @quantity(cell['Payable Hours']) FROM file_records WHERE kind = 'TimeEntries'
    UNION ALL SELECT location_id, business_date, line_no, 'dim_employee', @id(cell['Employee Id']),
           NULL FROM file_records WHERE kind = 'TimeEntries' AND @text(cell['Employee']) IS NOT NULL
) SEMI JOIN file_orders USING (location_id, business_date)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
