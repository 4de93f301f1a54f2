SELECT order_id, location_id,
       location_id || ':' || coalesce(revenue_center, 'Unspecified') AS revenue_center_id,
       opened_at, paid_at, closed_at, guest_count, checks AS check_count, dining_area,
       dining_option, order_source, service_period, tab_name, discount_amount, amount, tax, tip,
       gratuity, total, voided, duration AS duration_seconds, business_date
FROM stored_orders
