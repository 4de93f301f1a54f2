WITH findings(location_id, business_date, finding) AS (
    SELECT location_id, business_date, 'orders' FROM order_rows
    UNION SELECT location_id, business_date, 'name' FROM order_rows WHERE location_name IS NOT NULL
    UNION SELECT location_id, business_date, if(id IS NULL, 'null_key', 'rows') FROM (
        SELECT location_id, business_date, order_id AS id FROM order_details
        UNION ALL SELECT location_id, business_date, payment_id FROM payment_details
        UNION ALL SELECT location_id, business_date, cash_entry_id FROM cash_entries
        UNION ALL SELECT location_id, business_date, time_entry_id FROM time_entries
        UNION ALL SELECT location_id, business_date, 0 FROM modifier_selections
        UNION ALL SELECT location_id, business_date,
                         unnest([item_selection_id, check_id, menu_item_id]) FROM item_selections)
    UNION SELECT location_id, business_date, 'null_name' FROM (
        SELECT location_id, business_date, line_no, 'dish' AS kind, menu_item_id AS id,
               menu_item_name AS name FROM item_rows
        UNION ALL SELECT location_id, business_date, line_no, 'employee', employee_id, employee_name
        FROM shift_rows
        UNION ALL SELECT location_id, business_date, line_no, 'modifier', modifier_id, modifier_name
        FROM kept_modifiers)
    WHERE id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY location_id, business_date, kind, id)
        AND name IS NULL
    UNION SELECT location_id, business_date, 'orphan_item'
    FROM item_selections ANTI JOIN order_details USING (location_id, business_date, order_id)
    WHERE order_id IS NOT NULL
    UNION SELECT location_id, business_date, 'orphan_modifier'
    FROM kept_modifiers
    ANTI JOIN item_selections USING (location_id, business_date, item_selection_id)
    WHERE item_selection_id IS NOT NULL
), judged AS (
    SELECT location_id, business_date, bool_or(finding = 'orders') AS has_orders,
           CASE WHEN NOT bool_or(finding = 'orders') THEN NULL
                WHEN NOT bool_or(finding = 'name') THEN 'no_location_name'
                WHEN bool_or(finding = 'null_key') THEN 'null_key'
                WHEN bool_or(finding = 'null_name') THEN 'null_name'
                WHEN bool_or(finding = 'orphan_item') THEN 'orphan_item'
                WHEN bool_or(finding = 'orphan_modifier') THEN 'orphan_modifier' END AS reason
    FROM findings GROUP BY location_id, business_date
), kept AS (
    SELECT location_id, business_date, order_id
    FROM order_details JOIN judged USING (location_id, business_date)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
)
SELECT location_id, business_date,
       CASE WHEN NOT has_orders THEN 'skipped' WHEN reason IS NULL THEN 'loaded'
            ELSE 'rejected' END AS status,
       reason, count(order_id) AS stored_orders
FROM judged LEFT JOIN kept USING (location_id, business_date)
GROUP BY ALL
