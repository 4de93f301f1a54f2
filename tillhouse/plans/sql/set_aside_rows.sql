WITH offered(table_name, file_name, location_id, business_date, line_no, id, name) AS (
    SELECT unnest(['fact_order', 'dim_location']), 'OrderDetails.csv', location_id, business_date,
           line_no, unnest([order_id, 0]), unnest(['', location_name]) FROM order_rows
    UNION ALL SELECT 'fact_payment', 'PaymentDetails.csv', location_id, business_date, line_no,
           payment_id, '' FROM payment_details
    UNION ALL SELECT unnest(['fact_order_item', 'dim_menu_item']), 'ItemSelectionDetails.csv',
           location_id, business_date, line_no, unnest([item_selection_id, menu_item_id]),
           unnest(['', menu_item_name]) FROM item_rows
    UNION ALL SELECT 'fact_order_item_modifier', 'ModifiersSelectionDetails.csv', location_id,
           business_date, line_no, modifier_selection_id, NULL
    FROM modifier_selections ANTI JOIN kept_modifiers USING (location_id, business_date, line_no)
    UNION ALL SELECT 'dim_modifier', 'ModifiersSelectionDetails.csv', location_id, business_date,
           line_no, modifier_id, modifier_name FROM kept_modifiers
    UNION ALL SELECT 'fact_cash_drawer', 'CashEntries.csv', location_id, business_date, line_no,
           cash_entry_id, '' FROM cash_entries
    UNION ALL SELECT unnest(['fact_time_entry', 'dim_employee']), 'TimeEntries.csv', location_id,
           business_date, line_no, unnest([time_entry_id, employee_id]),
           unnest(['', employee_name]) FROM shift_rows
)
SELECT table_name,
       CASE WHEN id IS NULL THEN 'null_key'
            WHEN table_name = 'fact_order_item_modifier' THEN 'unknown_line'
            ELSE 'null_name' END AS reason,
       file_name, location_id, business_date, line_no
FROM offered SEMI JOIN order_days USING (location_id, business_date)
WHERE id IS NULL OR name IS NULL
