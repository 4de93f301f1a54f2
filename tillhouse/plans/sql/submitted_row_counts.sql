-- The run log without its run_id, which is only required to be unique.
WITH submitted(location_id, business_date, name) AS (
    SELECT location_id, business_date, 'fact_order' FROM order_details
    UNION ALL SELECT location_id, business_date, 'fact_payment' FROM payment_details
    UNION ALL SELECT location_id, business_date, 'fact_order_item' FROM item_selections
    UNION ALL SELECT location_id, business_date, 'fact_order_item_modifier' FROM kept_modifiers
    UNION ALL SELECT location_id, business_date, 'fact_cash_drawer' FROM cash_entries
    UNION ALL SELECT location_id, business_date, 'fact_time_entry' FROM time_entries
    UNION ALL SELECT location_id, business_date, 'dim_location' FROM order_days
    UNION ALL SELECT location_id, business_date, 'dim_revenue_center' FROM order_rows
    GROUP BY location_id, business_date, revenue_center, dining_area, service_period
    UNION ALL SELECT location_id, business_date, name FROM (
        SELECT location_id, business_date, 'dim_employee' AS name, employee_id AS id
        FROM time_entries
        UNION SELECT location_id, business_date, 'dim_menu_item', menu_item_id FROM item_selections
        UNION SELECT location_id, business_date, 'dim_modifier', modifier_id FROM kept_modifiers
        UNION SELECT location_id, business_date, 'fact_check', check_id FROM item_selections
        UNION SELECT location_id, business_date, 'fact_check', check_id FROM payment_details)
    WHERE id IS NOT NULL
)
SELECT location_id, business_date,
       location_id || '/' || strftime(business_date, '%Y%m%d') AS source_folder, 'loaded' AS status,
       '{' || array_to_string(list_transform(
           ['dim_employee', 'dim_location', 'dim_menu_item', 'dim_modifier', 'dim_revenue_center',
            'fact_cash_drawer', 'fact_check', 'fact_order', 'fact_order_item',
            'fact_order_item_modifier', 'fact_payment', 'fact_time_entry'],
           lambda name: '"' || name || '":' || coalesce(counts[name], 0)), ',') || '}' AS row_counts
FROM (SELECT location_id, business_date, histogram(name) AS counts FROM submitted GROUP BY ALL)
SEMI JOIN order_days USING (location_id, business_date)
