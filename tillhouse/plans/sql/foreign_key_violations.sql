WITH pointers(child_table, child_column, child_id, parent_table, missing_value) AS (
    -- An order's revenue center is derived from the order itself, so it always exists.
    SELECT 'fact_order', 'location_id', order_id, 'dim_location', location_id FROM stored_orders
    UNION ALL SELECT 'fact_cash_drawer', 'location_id', cash_entry_id, 'dim_location', location_id
    FROM stored_cash
    UNION ALL SELECT 'fact_time_entry', 'location_id', time_entry_id, 'dim_location', location_id
    FROM stored_shifts
    UNION ALL SELECT 'fact_time_entry', 'employee_id', time_entry_id, 'dim_employee', employee_id
    FROM stored_shifts
    UNION ALL SELECT 'fact_check', 'order_id', check_id, 'fact_order', order_id FROM stored_checks
    UNION ALL SELECT 'fact_payment', 'check_id', payment_id, 'fact_check', check_id
    FROM stored_payments
    UNION ALL SELECT 'fact_order_item', unnest(['order_id', 'check_id', 'menu_item_id']),
           item_selection_id, unnest(['fact_order', 'fact_check', 'dim_menu_item']),
           unnest([order_id, check_id, menu_item_id]) FROM stored_items
    UNION ALL SELECT 'fact_order_item_modifier', unnest(['item_selection_id', 'modifier_id']),
           modifier_selection_id, unnest(['fact_order_item', 'dim_modifier']),
           unnest([item_selection_id, modifier_id]) FROM stored_modifiers
), parents(parent_table, missing_value) AS (
    SELECT 'dim_location', location_id FROM named_stores
    UNION ALL SELECT 'dim_employee', employee_id FROM newest_employees
    UNION ALL SELECT 'dim_menu_item', menu_item_id FROM newest_dishes
    UNION ALL SELECT 'dim_modifier', modifier_id FROM newest_modifiers
    UNION ALL SELECT 'fact_order', order_id FROM stored_orders
    UNION ALL SELECT 'fact_check', check_id FROM stored_checks
    UNION ALL SELECT 'fact_order_item', item_selection_id FROM stored_items
)
SELECT * FROM pointers ANTI JOIN parents USING (parent_table, missing_value)
WHERE missing_value IS NOT NULL
