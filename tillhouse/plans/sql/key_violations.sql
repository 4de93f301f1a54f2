WITH records(table_name, location_id, business_date, id, nameless) AS (
    SELECT 'order_details', location_id, business_date, order_id, location_name IS NULL
    FROM order_rows
    UNION ALL SELECT 'payment_details', location_id, business_date, payment_id, false
    FROM payment_details
    UNION ALL SELECT 'item_selections', location_id, business_date, item_selection_id,
           menu_item_id IS NOT NULL AND menu_item_name IS NULL FROM item_rows
    UNION ALL SELECT 'modifier_selections', location_id, business_date, modifier_selection_id,
           modifier_id IS NOT NULL AND modifier_name IS NULL FROM modifier_rows
    UNION ALL SELECT 'time_entries', location_id, business_date, time_entry_id,
           employee_id IS NOT NULL AND employee_name IS NULL FROM shift_rows
    UNION ALL SELECT 'cash_entries', location_id, business_date, cash_entry_id, false
    FROM cash_entries
    UNION ALL SELECT 'kitchen_timings', location_id, business_date, kitchen_event_id, false
    FROM kitchen_timings
)
SELECT table_name, location_id, count(*) AS row_count, count(*) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (uses > 1) AS repeated_keys,
       count(id) - count(DISTINCT id) AS surplus_rows,
       count(DISTINCT id) FILTER (dates > 1) AS moved_keys, count(*) FILTER (nameless) AS null_names
FROM (SELECT *, count(*) OVER same_key AS uses, count(DISTINCT business_date) OVER same_key AS dates
      FROM records WINDOW same_key AS (PARTITION BY table_name, location_id, id))
GROUP BY table_name, location_id
