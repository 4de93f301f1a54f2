WITH chosen AS (
    SELECT DISTINCT location_id, business_date FROM located_files WHERE business_date IS NOT NULL
    QUALIFY business_date >= max(business_date) OVER (PARTITION BY location_id) - 7
), sold AS (
    SELECT * FROM file_orders SEMI JOIN chosen USING (location_id, business_date)
), paid AS (
    SELECT * FROM file_payments SEMI JOIN chosen USING (location_id, business_date)
), figures AS (
    SELECT location_id, sum(amount)::DOUBLE AS gross, sum(amount - discount_amount)::DOUBLE AS net,
           count(line_no) AS orders, sum(guest_count) AS guests
    FROM chosen LEFT JOIN sold USING (location_id, business_date) GROUP BY location_id
), entries(location_id, section, label, value) AS (
    SELECT location_id, 'kpi',
           unnest(['gross', 'net', 'orders', 'guests', 'avg_check', 'per_guest']),
           unnest([gross, net, orders, guests, net / nullif(orders, 0), net / nullif(guests, 0)])
    FROM figures
    UNION ALL SELECT location_id, unnest(['day', 'month', 'dining_option', 'order_source']),
           unnest([strftime(opened_at, '%Y-%m-%d'), strftime(opened_at, '%Y-%m'), dining_option,
                   order_source]), amount FROM sold
    UNION ALL SELECT location_id, unnest(['payment', 'tip']), payment_type, unnest([total, tip])
    FROM paid
    UNION ALL SELECT location_id, 'top_item', menu_item_name, coalesce(sum(net_price), 0) AS sales
    FROM file_items SEMI JOIN chosen USING (location_id, business_date)
    WHERE menu_item_name IS NOT NULL GROUP BY location_id, menu_item_name
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, menu_item_name) <= 10
)
SELECT location_id, section, label, coalesce(fsum(value), 0) AS value
FROM entries WHERE label IS NOT NULL GROUP BY ALL
