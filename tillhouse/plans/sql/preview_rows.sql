SELECT table_name, location_id, business_date,
       row_number() OVER (PARTITION BY table_name, location_id, business_date
                          ORDER BY line_no)::INT AS row_no,
       line_no, record_id, raw_amount
FROM (SELECT 'order_details' AS table_name, location_id, business_date, line_no,
             order_id AS record_id, amount AS raw_amount FROM order_details
      UNION ALL SELECT 'payment_details', location_id, business_date, line_no, payment_id, amount
      FROM payment_details
      UNION ALL SELECT 'item_selections', location_id, business_date, line_no, item_selection_id,
             net_price FROM item_selections)
QUALIFY row_no <= 5
