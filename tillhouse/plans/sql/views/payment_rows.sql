SELECT payment_id, location_id, business_date, line_no, order_id, check_id,
       @whole(check_number) AS check_number, @time(paid_at) AS paid_at,
       @text(tab_name) AS tab_name, @text(dining_option) AS dining_option,
       @text(house_account_number) AS house_account_number, @money(amount) AS amount,
       @money(tip) AS tip, @money(gratuity) AS gratuity, @money(total) AS total,
       @money(swiped_amount) AS swiped_amount, @money(keyed_amount) AS keyed_amount,
       @time(refunded_at) AS refunded_at, @money(refund_amount) AS refund_amount,
       @money(refund_tip_amount) AS refund_tip_amount, @text(status) AS status,
       @text(payment_type) AS payment_type, @text(drawer_name) AS drawer_name,
       @text(card_type) AS card_type, @text(email) AS email, @text(phone) AS phone,
       @text(card_last4) AS card_last4, @text(payment_source) AS payment_source,
       @text(gift_card_last4) AS gift_card_last4, @text(gift_card_first5) AS gift_card_first5
FROM payment_details
