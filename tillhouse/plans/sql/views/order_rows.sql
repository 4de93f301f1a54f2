SELECT order_id, location_id, business_date, line_no,
       @text(location_name) AS location_name, @whole(checks) AS checks,
       @time(opened_at) AS opened_at, @whole(guest_count) AS guest_count,
       @text(tab_name) AS tab_name, @text(server_name) AS server_name,
       @text(revenue_center) AS revenue_center, @text(dining_area) AS dining_area,
       @text(service_period) AS service_period, @text(dining_option) AS dining_option,
       @money(discount_amount) AS discount_amount, @money(amount) AS amount, @money(tax) AS tax,
       @money(tip) AS tip, @money(gratuity) AS gratuity, @money(total) AS total,
       @boolean(voided) AS voided, @time(paid_at) AS paid_at, @time(closed_at) AS closed_at,
       @duration(duration) AS duration, @text(order_source) AS order_source
FROM order_details
