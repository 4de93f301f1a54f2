SELECT *, CASE WHEN table_name = 'dim_location' THEN (SELECT count(*) FROM named_stores)
               ELSE 0 END AS row_count
FROM (VALUES
    ('core', 'dim_location', 'location_id', 7),
    ('core', 'dim_employee', 'employee_id', 8),
    ('core', 'dim_revenue_center', 'center_id', 8),
    ('core', 'dim_menu_item', 'menu_item_id', 15),
    ('core', 'dim_modifier', 'modifier_id', 9),
    ('core', 'fact_order', 'order_id', 24),
    ('core', 'fact_check', 'check_id', 17),
    ('core', 'fact_payment', 'payment_id', 27),
    ('core', 'fact_order_item', 'item_selection_id', 19),
    ('core', 'fact_order_item_modifier', 'modifier_selection_id', 11),
    ('core', 'fact_kitchen_timing', 'kitchen_event_id', 10),
    ('core', 'fact_house_account_txn', 'txn_id', 9),
    ('core', 'fact_cash_drawer', 'cash_entry_id', 9),
    ('core', 'fact_time_entry', 'time_entry_id', 9),
    ('meta', 'etl_run_log', 'run_id', 9)
) AS declared(schema_name, table_name, key_column, column_count)
