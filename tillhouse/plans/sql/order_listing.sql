SELECT location_id, business_date, line_no, server_name, dining_option, order_source,
       coalesce(format('${:,.2f}', amount), '') AS amount_text, guest_count,
       strftime(opened_at, '%Y-%m-%d %H:%M') AS opened_text
FROM order_rows
