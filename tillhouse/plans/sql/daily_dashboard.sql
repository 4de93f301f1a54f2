WITH labelled(location_id, business_date, mix, label, amount) AS (
    SELECT location_id, business_date, unnest(['option', 'source']),
           unnest([dining_option, order_source]), amount FROM file_orders
    UNION ALL SELECT location_id, business_date, 'item', menu_item_name, net_price FROM file_items
    UNION ALL SELECT location_id, business_date, 'payment', payment_type, total FROM file_payments
), leaders AS (
    SELECT location_id, business_date,
           first(label ORDER BY sales DESC, label) FILTER (mix = 'option') AS top_dining_option,
           first(label ORDER BY sales DESC, label) FILTER (mix = 'source') AS top_order_source,
           first(label ORDER BY sales DESC, label) FILTER (mix = 'item') AS top_item,
           first(label ORDER BY sales DESC, label) FILTER (mix = 'payment') AS top_payment_type
    FROM (SELECT location_id, business_date, mix, label, coalesce(sum(amount), 0) AS sales
          FROM labelled WHERE label IS NOT NULL GROUP BY ALL)
    GROUP BY location_id, business_date
), figures AS (
    SELECT location_id, business_date, coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross_sales,
           coalesce(sum(amount - coalesce(discount_amount, 0)), 0)::DECIMAL(22,2) AS net_sales,
           count(*) AS orders, coalesce(sum(guest_count), 0)::BIGINT AS guests,
           net_sales::DOUBLE / orders AS avg_check,
           if(guests = 0, 0, net_sales::DOUBLE / guests) AS per_guest
    FROM file_orders GROUP BY location_id, business_date
)
SELECT * FROM figures LEFT JOIN leaders USING (location_id, business_date)
