SELECT table_name, count(id) AS row_count, coalesce(sum(measure), 0)::DECIMAL(22,2) AS measure_sum
FROM unnest(['dim_location', 'dim_revenue_center', 'dim_menu_item', 'dim_modifier', 'dim_employee',
             'fact_order', 'fact_check', 'fact_payment', 'fact_order_item',
             'fact_order_item_modifier', 'fact_cash_drawer', 'fact_time_entry']) AS t(table_name)
LEFT JOIN loaded_from_files USING (table_name)
GROUP BY table_name
