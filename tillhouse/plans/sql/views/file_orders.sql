SELECT location_id, business_date, line_no, @id(cell['Order Id']) AS order_id,
       @text(cell['Location']) AS location_name, @time(cell['Opened']) AS opened_at,
       @whole(cell['# of Guests']) AS guest_count, @text(cell['Tab Names']) AS tab_name,
       @text(cell['Server']) AS server_name, @text(cell['Revenue Center']) AS revenue_center,
       @text(cell['Dining Options']) AS dining_option,
       @money(cell['Discount Amount']) AS discount_amount, @money(cell['Amount']) AS amount,
       @money(cell['Total']) AS total, @boolean(cell['Voided']) AS voided,
       @duration(cell['Duration (Opened to Paid)']) AS duration_seconds,
       @text(cell['Order Source']) AS order_source
FROM file_records WHERE kind = 'OrderDetails'
