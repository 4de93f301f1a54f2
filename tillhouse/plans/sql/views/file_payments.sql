SELECT location_id, business_date, line_no, @id(cell['Payment Id']) AS payment_id,
       @id(cell['Check Id']) AS check_id, @text(cell['Type']) AS payment_type,
       @money(cell['Amount']) AS amount, @money(cell['Tip']) AS tip,
       CASE WHEN map_contains(cell, 'Total') THEN @money(cell['Total'])
            ELSE @money(cell['PaymentAmount']) END AS total
FROM file_records WHERE kind = 'PaymentDetails'
