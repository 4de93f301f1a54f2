SELECT location_id, business_date,
       count(*) FILTER (table_name = 'fact_order') AS orders,
       count(*) FILTER (table_name = 'fact_check') AS checks,
       count(*) FILTER (table_name = 'fact_payment') AS payments,
       count(*) FILTER (table_name = 'fact_order_item') AS item_lines,
       count(*) FILTER (table_name = 'fact_time_entry') AS shifts,
       coalesce(sum(measure) FILTER (table_name = 'fact_order'), 0)::DECIMAL(22,2) AS order_amount
FROM (SELECT DISTINCT location_id, business_date FROM file_orders)
LEFT JOIN loaded_from_files USING (location_id, business_date)
GROUP BY location_id, business_date
